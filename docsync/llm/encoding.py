"""BPE encoding and decoding that reuses the work on repeated pieces of text.

Texts are cut where their content says so: at single spaces, into chunks that end wherever a
rolling hash of the last words fires.  Equal passages give equal chunks in any document, so
a task encodes each of them once.  A chunk seen for the first time is put together from its
words, of which most are known too; only new words reach the tokenizer.

Encoding in parts is exact only if no token depends on what lies across a cut.  For each pair
of characters around a cut that a process meets first, the words on both sides are encoded
together and compared with the parts.  If they differ, the cut goes: the words are joined and
encoded again, together with their next neighbours, until parts and whole agree.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.llm.batches import portions

#: Words in a chunk, on average.
CHUNK_WORDS = 32
#: Words that a process remembers.  Beyond that it keeps those that it has met again, or none.
REMEMBERED = 500_000


class ChunkEncoder:
    """Encodes texts as ``tokenizer.encode(text, add_special_tokens=False)`` does."""

    def __init__(self, definition: str, chunk_words: int = CHUNK_WORDS, remembered: int = REMEMBERED):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk_words, self.remembered = chunk_words, remembered
        self.words: dict[str, bytes] = {}  # with the space before them, to ids as int32
        self.common: set[str] = set()  # those that were met again
        self.chunks: dict[tuple[str, ...], bytes] = {}
        self.met: set[int] = set()  # hashes of chunks; only what comes again is kept
        self.safe: set[tuple[str, str]] = set()  # characters around a space where a cut changes nothing
        self.unsafe: set[tuple[str, str]] = set()

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32).tobytes()

    def _cut(self, text: str) -> list[str]:
        """The words of a text: parts whose encodings make up that of the whole."""
        parts = text.split(" ")
        if "" not in parts:
            around = set(zip([x[-1] for x in parts[:-1]], [x[0] for x in parts[1:]]))
            if around <= self.safe:
                return parts
        out = [parts[0]]
        for part in parts[1:]:
            if self._agrees(out[-1], part):
                out.append(part)
            else:
                out[-1] = f"{out[-1]} {part}"
        return out

    def _agrees(self, left: str, right: str) -> bool:
        if not left or not right or left[-1] == " ":
            return False
        pair = (left[-1], right[0])
        if pair not in self.safe and pair not in self.unsafe:
            same = self._ids(f"{left} {right}") == self._ids(left) + self._ids(f" {right}")
            (self.safe if same else self.unsafe).add(pair)
        return pair in self.safe

    def _learn(self, words: set[str]) -> None:
        unknown = words - self.words.keys()
        if len(self.words) + len(unknown) > self.remembered:
            self.forget()
            if len(self.words) > self.remembered // 2:
                self.words, self.common = {}, set()
            unknown = words - self.words.keys()
        self.common |= words - unknown
        batch = list(unknown)
        for word, encoded in zip(batch, self.tokenizer.encode_batch_fast([f" {w}" for w in batch], add_special_tokens=False)):
            self.words[word] = array("i", encoded.ids).tobytes()

    def forget(self) -> None:
        """Frees all memory but that of common words, as most others never come again."""
        self.words = {w: self.words[w] for w in self.common}
        self.chunks, self.met = {}, set()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        cut = [self._cut(x) for x in texts]
        self._learn(set().union(*(x[1:] for x in cut)))
        return [np.frombuffer(b"".join(self._chunks(x)), np.int32) for x in cut]

    def _chunks(self, words: list[str]) -> Iterator[bytes]:
        # The first word has no space before it, and may be encoded otherwise.
        yield self._ids(words[0])
        begin, hashes = 1, list(map(hash, words))
        # The hash rolls over two words.
        ends = [i for i, (x, y) in enumerate(zip(hashes[1:], hashes), 2) if (x ^ y >> 3) % self.chunk_words == 0]
        for end in [*ends, len(words)]:
            if begin < end:
                chunk = tuple(words[begin:end])
                ids = self.chunks.get(chunk)
                if ids is None:
                    ids = b"".join(map(self.words.__getitem__, chunk))
                    name = hash(chunk)
                    if name in self.met:
                        self.chunks[chunk] = ids
                    self.met.add(name)
                yield ids
                begin = end

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        """As ``tokenizer.decode(ids, skip_special_tokens=False)``."""
        return self.tokenizer.decode_batch([x.tolist() for x in ids], skip_special_tokens=False)


@lru_cache(1)
def _encoder(definition: str) -> ChunkEncoder:
    """The encoder of this process, which keeps the common words of earlier tasks."""
    return ChunkEncoder(definition)


def tokenizer_definition(path: str | None = None) -> str:
    """The JSON definition of a tokenizer; by default the lower-casing word BPE in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, definition: str, text_col: str = "text") -> DataFrame:
    """``docs`` with columns ``token_ids array<int>`` and ``decoded string``.

    Null and empty texts have no tokens and decode to empty text.  All rows and columns
    stay, in any number of copies; existing columns of these two names are replaced.
    """
    docs = docs.drop("token_ids", "decoded")
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        encoder = _encoder(definition)
        for batch in batches:
            for rows in portions(batch, at):
                ids = encoder.encode([x or "" for x in rows.column(at).to_pylist()])
                bounds = np.cumsum([0, *map(len, ids)])
                tokens = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate([*ids, np.zeros(0, np.int32)])))
                yield pa.RecordBatch.from_arrays([*rows.columns, tokens, pa.array(encoder.decode(ids), pa.string())], names=[*rows.schema.names, "token_ids", "decoded"])
        encoder.forget()

    schema = docs.withColumns({"token_ids": F.lit(None).cast("array<int>"), "decoded": F.lit(None).cast("string")}).schema
    return docs.mapInArrow(run, schema)


def encoded_documents(spark, folder: str) -> DataFrame:
    """How many tokens has each document, and do encoding and decoding give what they should?"""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return encode_documents(docs, tokenizer_definition()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
