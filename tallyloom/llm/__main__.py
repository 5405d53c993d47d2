"""CLI entry point for corpus jobs: ``python -m tallyloom.llm corpus <job> --data-dir ...``."""

from tallyloom.cli import main
from tallyloom.llm import queries

if __name__ == "__main__":
    main(areas={"corpus": queries})
