"""Tree-reduced byte-level BPE against the encoding of whole texts.  All texts are made up."""

import base64
import hashlib
import os

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from docsync.llm.byte_encoding import SPLIT, TreeEncoder, byte_encoded_documents, encode_bytes, token_ranks

RANKS = token_ranks()
WHOLE = tiktoken.Encoding(
    "whole", pat_str=SPLIT, special_tokens={}, mergeable_ranks={base64.b64decode(a): int(b) for a, b in map(bytes.split, RANKS.splitlines())}
)
SMALL_LEAVES = TreeEncoder(RANKS, leaf=3)
PARTS = ["'", "re", "'s", "ll", " ", "  ", "\n", "\t", "\x1c", "\x85", "　", "the", "Wort", "é", "é", "12", "3", "!", "。", "漢字", "かな", "한글", "🙂", "-", "힤", "<|endoftext|>"]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=40).map("".join) | st.text(max_size=60))
def test_joined_parts_equal_the_whole(text):
    ids = SMALL_LEAVES.encode(text)
    assert ids == WHOLE.encode_ordinary(text)
    assert SMALL_LEAVES.decode(ids) == text.encode()


def test_parts_can_be_joined_in_any_grouping():
    a, b, c = "I don", "'", "t know  \n what'"
    e = SMALL_LEAVES.encode
    left = SMALL_LEAVES.join(a + b, SMALL_LEAVES.join(a, e(a), b, e(b)), c, e(c))
    right = SMALL_LEAVES.join(a, e(a), b + c, SMALL_LEAVES.join(b, e(b), c, e(c)))
    assert left == right == WHOLE.encode_ordinary(a + b + c)


def test_documents_with_odd_rows(spark, prose):
    long = prose(1, 200_000)  # over a million characters
    unbroken = "x1" * 5000 + "y" * 9000
    rows = [(1, None, b"old"), (2, "", b"old"), (3, long, None), (3, long, None), (None, unbroken, None), (5, "It's 5  o'clock", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded binary")
    got = encode_bytes(docs, RANKS).collect()
    assert len(got) == len(rows)
    for row in got:
        assert np.frombuffer(row.packed_ids, "<u4").tolist() == WHOLE.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    assert encode_bytes(docs.limit(0), RANKS).count() == 0


def test_digests_of_a_table(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in byte_encoded_documents(spark, folder).collect()}
    want = {}
    for i, text in texts.items():
        ids = WHOLE.encode_ordinary(text)
        want[i] = (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
    assert got == want
