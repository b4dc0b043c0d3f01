"""Byte-level BPE by tree reduction: the encodings of neighbouring parts are joined into that of both.

A text is halved until its parts are short, and these are encoded.  Where two parts meet, their
tokens may differ from those of the whole.  So a window around the seam is encoded again, and it
grows on both sides until it ends at a *safe place*: one where the split pattern begins a new match
whatever comes before or after.  Nothing that happens on one side of such a place can reach the
other, so all tokens outside the window are final.  A part without a safe place lies in the window
as a whole.  Joining is associative, so parts of any size and number give the same tokens.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync.llm.batches import portions

#: How texts are split before their bytes are merged: contractions, words, numbers, signs and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters, or tokens when decoding, that are not halved any further.
LEAF = 2048

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Letters and signs that have been so in all versions of Unicode since 2.0.
_LETTER = r"A-Za-z\u3041-\u3094\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3"
_SIGN = r"!-/:-@\[-`{-~\u3001\u3002\uff01\uff0c\uff1f"
#: Before white space after anything else, and between a letter and a sign after it.
SAFE_PLACE = re.compile(f"(?<=[^{_SPACE}])(?=[{_SPACE}])|(?<=[{_LETTER}])(?=[{_SIGN}])")


class TreeEncoder:
    """Encodes and decodes as the ranks and ``SPLIT`` say, without special tokens."""

    def __init__(self, ranks: bytes, leaf: int = LEAF):
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.bpe = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
        self.length = {rank: len(token) for token, rank in table.items()}
        self.leaf = leaf

    def encode(self, text: str) -> list[int]:
        if len(text) <= self.leaf:
            return self.bpe.encode_ordinary(text)
        middle = len(text) // 2
        return self.join(text[:middle], self.encode(text[:middle]), text[middle:], self.encode(text[middle:]))

    def join(self, left: str, left_ids: list[int], right: str, right_ids: list[int]) -> list[int]:
        """The ids of ``left + right``, from those of both."""
        begin, end = self._window(left, right)
        before = self._final(reversed(left_ids), len(left_ids), left[begin:])
        after = self._final(right_ids, len(right_ids), right[:end])
        return left_ids[:before] + self.bpe.encode_ordinary(left[begin:] + right[:end]) + right_ids[len(right_ids) - after :]

    @staticmethod
    def _window(left: str, right: str) -> tuple[int, int]:
        """Where the window begins in ``left`` and ends in ``right``."""
        # One character beyond each end is seen too, as a place is safe by its two neighbours.
        reach, begin, end = 16, None, None
        while begin is None or end is None:
            if begin is None:
                near = left[-reach - 1 :]
                places = [m.start() for m in SAFE_PLACE.finditer(near + right[:1])]
                begin = len(left) - len(near) + places[-1] if places else None if len(near) > reach else 0
            if end is None:
                found = SAFE_PLACE.search(left[-1:] + right[: reach + 1], len(left[-1:]))
                end = found.start() - len(left[-1:]) if found else None if len(right) > reach else len(right)
            reach *= 2
        return begin, end

    def _final(self, ids, count: int, changed: str) -> int:
        """How many of ``count`` tokens are left without those of ``changed``, which come first in ``ids``."""
        size = len(changed.encode())
        for token in ids if size else ():
            size -= self.length[token]
            count -= 1
            if size <= 0:
                break
        return count

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self.leaf:
            return self.bpe.decode_bytes(ids)
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@lru_cache(1)
def _encoder(ranks: bytes) -> TreeEncoder:
    return TreeEncoder(ranks)


def token_ranks(path: str | None = None) -> bytes:
    """The lines of a rank file; by default the multilingual one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        return f.read()


def encode_bytes(docs: DataFrame, ranks: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with ``packed_ids binary``, the token ids as little-endian 32-bit integers, and
    ``decoded binary``, the bytes that they stand for.

    Null and empty texts have no tokens.  All rows and columns stay, in any number of copies;
    existing columns of these two names are replaced.  A text of any length is encoded whole.
    """
    docs = docs.drop("packed_ids", "decoded")
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks)
        for batch in batches:
            for rows in portions(batch, at):
                ids = [encoder.encode(x or "") for x in rows.column(at).to_pylist()]
                packed = pa.array([np.array(x, "<u4").tobytes() for x in ids], pa.binary())
                decoded = pa.array(map(encoder.decode, ids), pa.binary())
                yield pa.RecordBatch.from_arrays([*rows.columns, packed, decoded], names=[*rows.schema.names, "packed_ids", "decoded"])

    schema = docs.withColumns({"packed_ids": F.lit(None).cast("binary"), "decoded": F.lit(None).cast("binary")}).schema
    return docs.mapInArrow(run, schema)


def byte_encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many byte-level tokens has each document, and do encoding and decoding give what they should?"""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return encode_bytes(docs, token_ranks()).select(
        "doc_id",
        (F.octet_length("packed_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
