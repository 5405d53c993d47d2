"""Exactly-once file ingestion for input tables that have no key to deduplicate on."""

from zlib import crc32

from pyspark.sql import DataFrame

from tallyloom.operators.checks import IntegrityError
from tallyloom.schema import to_ddl
from tallyloom.sources.inputs import INPUT_COLUMNS, input_path
from tallyloom.sources.literals import from_rows
from tallyloom.sources.warehouse import Transaction


def claim_new_files(
    txn: Transaction, data_dir: str, name: str, consumer: str
) -> list[str]:
    """Claim and return the files of an input table that no committed transaction has claimed for ``consumer``.

    Input may arrive as new files in a directory or as a new directory. A file modified after it was claimed raises
    ``IntegrityError``, because its new rows cannot be distinguished from those already ingested.
    """
    files = txn.spark.read.format("binaryFile").load(input_path(data_dir, name))
    new_paths = []
    for path, stat in sorted(
        files.selectExpr(
            "path", "concat(length, '@', unix_millis(modificationTime))"
        ).collect()
    ):
        marker_key = f"{consumer} took {path}"
        fingerprint = crc32(stat.encode())
        if marker_key not in txn.marks:
            new_paths.append(path)
        if txn.marks.setdefault(marker_key, fingerprint) != fingerprint:
            raise IntegrityError(
                f"{path} was changed after it had been loaded; deliver new rows in new files"
            )
    return new_paths


def claim_new_rows(
    txn: Transaction, data_dir: str, name: str, consumer: str
) -> DataFrame:
    """Claim new files with :func:`claim_new_files` and return their rows."""
    if paths := claim_new_files(txn, data_dir, name, consumer):
        return txn.spark.read.schema(to_ddl(INPUT_COLUMNS[name])).parquet(*paths)
    return from_rows(txn.spark, [], INPUT_COLUMNS[name])
