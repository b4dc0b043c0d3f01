"""Token counts by section of a text, from one encoding of the whole text.

Encoding sections one by one gives other tokens than the whole text has.  Here each text is
encoded once; the character span of each token is then joined to the spans of the sections.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: How the byte-level vocabulary splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Who gets a token that crosses the border of two or more sections.
RULES = ("start", "end", "largest")


def rank_file(path: str | None = None) -> bytes:
    """The ranks of a byte-level BPE; by default those in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


@lru_cache(1)
def _encoding(ranks: bytes):
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    lengths = np.zeros(max(table.values()) + 1, np.int64)
    lengths[list(table.values())] = [*map(len, table)]
    return tiktoken.Encoding("sections", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}), lengths


def allocate(ends: np.ndarray, borders: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each section, and how many of them it shares with another section.

    Token ``i`` spans the bytes from ``ends[i - 1]`` to ``ends[i]``, section ``j`` those from
    ``borders[j]`` to ``borders[j + 1]``.  A token in several sections counts once: for the
    one in which it starts or ends, or that has most of its bytes (the first of equals).
    """
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    low = np.searchsorted(borders, starts, "right") - 1
    high = np.searchsorted(borders, ends, "left") - 1
    owner = {"start": low, "end": high, "largest": low.copy()}[rule]
    crossing = np.flatnonzero(low != high)
    if rule == "largest":
        for i in crossing:
            cuts = np.clip(borders[low[i] : high[i] + 2], starts[i], ends[i])
            owner[i] = low[i] + int(np.argmax(np.diff(cuts)))
    n = len(borders) - 1
    return np.bincount(owner, minlength=n), np.bincount(owner[crossing], minlength=n)


def count_section_tokens(docs: DataFrame, ranks: bytes, rule: str = "largest", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, section, start, end, n_tokens, n_crossing)`` for each line of each text.

    A section is a line with its break; ``start`` and ``end`` are character offsets, end
    exclusive.  The counts of a text add up to the length of its whole encoding, and
    ``n_crossing`` of them also cover a part of another section, allocated by ``rule`` (one of
    ``RULES``).  A null or empty text is one empty section without tokens.  Repeated rows
    and null ids are counted each for itself; other columns are ignored.
    """
    if rule not in RULES:
        raise ValueError(f"no such rule: {rule}")
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, lengths = _encoding(ranks)
        for batch in batches:
            rows, columns = [], [[] for _ in range(5)]
            for i, text in enumerate(batch.column(1)):
                text = text.as_py() or ""
                data = np.frombuffer(text.encode(), np.uint8)
                borders = np.unique([0, *(np.flatnonzero(data == 10) + 1), len(data)])
                borders = borders if len(data) else np.zeros(2, np.int64)
                ends = np.cumsum(lengths[encoding.encode_ordinary(text)]) if text else np.zeros(0, np.int64)
                # Characters before each byte: all bytes that do not continue one.
                characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[borders]
                counts, crossing = allocate(ends, borders, rule) if text else (np.zeros(1, np.int64),) * 2
                rows.append(np.full(len(counts), i))
                for column, values in zip(columns, (np.arange(len(counts)), characters[:-1], characters[1:], counts, crossing)):
                    column.append(values)
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.concatenate(rows))), *(pa.array(np.concatenate(c).astype(np.int64)) for c in columns)],
                    names=[id_col, "section", "start", "end", "n_tokens", "n_crossing"],
                )

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, section long, start long, `end` long, n_tokens long, n_crossing long")


def section_tokens(spark, folder: str) -> DataFrame:
    """How many tokens does each line of each document take?"""
    return count_section_tokens(spark.read.parquet(f"{folder}/documents.parquet"), rank_file())
