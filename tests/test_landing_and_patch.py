"""Landing files and merge patches.  The file texts below are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from docsync.functions import json as J
from docsync.operators.rebuild import merge_patch_value
from docsync.sources import landing as L

GOOD = '{"protocolSection":{"identificationModule":{"nctId":"NCT1"}}}'


@pytest.mark.parametrize(
    "text,lines,reason",
    [
        ("", False, "EMPTY"),
        ("  \n", False, "EMPTY"),
        ('{"a":', False, "INVALID_JSON"),
        ("[1]", False, "INVALID_JSON"),
        (GOOD + " x", False, "TRAILING_CONTENT"),
        (GOOD + GOOD, False, "TRAILING_CONTENT"),
        ('{"a":1,"a":2}', False, "DUPLICATE_MEMBER"),
        ('{"a":1}', False, "MISSING_KEY"),
        (GOOD, False, None),
        (GOOD + "\n\n" + GOOD + "\n", True, None),
        (GOOD + "\n" + '{"a":', True, "INVALID_JSON"),
        ("\n \n", True, "EMPTY"),
    ],
)
def test_file_reason(text, lines, reason):
    assert L.file_reason(text, lines) == reason


def test_ingest_splits_lines_and_quarantines(spark):
    rows = [
        ("landing/d1/a.json", 1, None, 1, GOOD),
        ("landing/d1/b.jsonl", 1, None, 1, GOOD + "\n\n" + GOOD.replace("NCT1", "NCT2")),
        ("landing/d2/c.json", 2, None, 1, ""),
        ("landing/d2/c.txt", 2, None, 1, "not json"),
        ("landing/d2/c.json", 2, None, 1, ""),
    ]
    df = spark.createDataFrame(rows, L.LANDING_SCHEMA).withColumn("arrived_at", F.current_timestamp())
    docs, bad = L.ingest(df)
    got = sorted((r["source_file"], r["ordinal"], r["nct_id"]) for r in docs.collect())
    assert got == [("landing/d1/a.json", 1, "NCT1"), ("landing/d1/b.jsonl", 1, "NCT1"), ("landing/d1/b.jsonl", 2, "NCT2")]
    assert [(r["file_path"], r["reason"]) for r in bad.collect()] == [("landing/d2/c.json", "EMPTY")]


# Appendix A of RFC 7386: (target, patch, result).
RFC_VECTORS = [
    ({"a": "b"}, {"a": "c"}, {"a": "c"}),
    ({"a": "b"}, {"b": "c"}, {"a": "b", "b": "c"}),
    ({"a": "b"}, {"a": None}, {}),
    ({"a": "b", "b": "c"}, {"a": None}, {"b": "c"}),
    ({"a": ["b"]}, {"a": "c"}, {"a": "c"}),
    ({"a": "c"}, {"a": ["b"]}, {"a": ["b"]}),
    ({"a": {"b": "c"}}, {"a": {"b": "d", "c": None}}, {"a": {"b": "d"}}),
    ({"a": [{"b": "c"}]}, {"a": [1]}, {"a": [1]}),
    (["a", "b"], ["c", "d"], ["c", "d"]),
    ({"a": "b"}, ["c"], ["c"]),
    ({"a": "foo"}, None, None),
    ({"a": "foo"}, "bar", "bar"),
    ({"e": None}, {"a": 1}, {"e": None, "a": 1}),
    ([1, 2], {"a": "b", "c": None}, {"a": "b"}),
    ({}, {"a": {"bb": {"ccc": None}}}, {"a": {"bb": {}}}),
]


@pytest.mark.parametrize("target,patch,result", RFC_VECTORS)
def test_merge_patch_python(target, patch, result):
    assert merge_patch_value(target, patch) == result


def test_merge_patch_columns(spark):
    rows = [(json.dumps(t),) for t, _p, _r in RFC_VECTORS]
    df = spark.createDataFrame(rows, "t string")
    for (target, patch, result), r in zip(RFC_VECTORS, df.collect()):
        out = spark.createDataFrame([r], "t string").select(J.text(J.merge_patch(J.parse(F.col("t")), patch)).alias("o")).first()["o"]
        assert json.loads(out) == result
