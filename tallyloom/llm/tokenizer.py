"""Spark column functions for byte-level BPE tokenization."""

import base64
import os
import re
from dataclasses import dataclass, field
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column

from tallyloom.llm.words import make_text_udf

DEFAULT_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization splits text into contractions, letters, digits, symbols and whitespace before BPE merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The encoder's regex engine overflows on very long matches, so runs of this length are encoded in chunks.
MAX_RUN_CHARS = 2**14
_RUN_PATTERN = re.compile(r"\s+|\S+")


@dataclass(frozen=True)
class Tokenizer:
    """BPE tokenizer. The rank file's contents are serialized with the job, so executors need no access to the file."""

    rank_file: bytes = field(repr=False)

    @classmethod
    def load(cls, path: str | None = None) -> "Tokenizer":
        """Load a ``.tiktoken`` rank file from ``path``, or the default file in TOKENIZER_DIR if no path is given."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "give the path of a .tiktoken rank file, or set TOKENIZER_DIR"
            )
        return cls(
            Path(path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_FILE}").read_bytes()
        )

    @property
    def padding_id(self) -> int:
        """The first unused token id."""
        return len(self.rank_file.splitlines())

    def count(self, text: Column | str) -> Column:
        """Return the number of tokens in ``text``, or 0 for null."""
        return make_text_udf(
            lambda texts: pa.array(map(len, self._encode(texts)), pa.int32()), "int"
        )(text)

    def encode(self, text: Column | str) -> Column:
        """Return the token ids of ``text``, or an empty array for null."""
        return make_text_udf(
            lambda texts: pa.array(self._encode(texts), pa.list_(pa.int32())),
            "array<int>",
        )(text)

    def _encode(self, texts: pa.Array) -> list[np.ndarray]:
        def encode_text(text: str) -> np.ndarray:
            ends = range(MAX_RUN_CHARS, len(text), MAX_RUN_CHARS)
            bounds = [
                0,
                *(
                    end
                    for end in ends
                    if _RUN_PATTERN.fullmatch(text, end - MAX_RUN_CHARS, end + 1)
                ),
                len(text),
            ]
            chunks = (text[start:end] for start, end in pairwise(bounds))
            return np.concat(
                [
                    self._encoding.encode_to_numpy(chunk, disallowed_special=())
                    for chunk in chunks
                ]
            )

        return [encode_text(text).view(np.int32) for text in texts.to_pylist()]

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.rank_file.splitlines())
        }
        return tiktoken.Encoding(
            "corpus",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
