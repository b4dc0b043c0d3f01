"""Gates and helpers that must hold at any size."""

import json

import pytest
from pyspark.sql import functions as F

from docsync.functions import json as J
from docsync.operators.checks import DataGateError, raise_on_rows
from docsync.session import broadcast_limit, distinct_rows
from docsync.sources.sites import parse_site_files
from docsync.spec import DEFAULT_SPEC


def test_every_bad_key_is_named(spark):
    bad = spark.range(1500).select(F.concat(F.lit("k"), "id").alias("nct_id"), F.lit("REPEATED").alias("problem"))
    with pytest.raises(DataGateError) as e:
        raise_on_rows(bad, "bad")
    assert all(f"'k{i}'" in str(e.value) for i in range(1500))


def test_long_arrays_sort_in_linear_time(spark):
    text = "[" + ",".join(f'{{"id":"{i * 7919 % 4000:04d}","n":{i}.50}}' for i in range(4000)) + "]"
    row = spark.createDataFrame([(text,)], "t string").select(J.sorted_array_text(F.parse_json("t"), "id").alias("t")).first()
    assert row.t.startswith('[{"id":"0000"') and row.t.count("id") == 4000


def test_repeated_rows_are_kept_once(spark):
    rows = [("a", None), ("a", None), ("a", ""), ("b", "x"), ("b", "x"), ("c", "y")]
    assert sorted(map(str, distinct_rows(spark.createDataFrame(rows, "p string, q string")).collect())) == sorted({str(r) for r in spark.createDataFrame(rows, "p string, q string").collect()})


def test_broadcast_threshold_has_units(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64MB")
        assert broadcast_limit(spark) == 64 << 20
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_a_number_beyond_bigint_is_null(spark):
    csv = "nct_id,site_name,city,country,enrollment,status,last_updated\nk,s,c,d,99999999999999999999,x,2020-01-01\n"
    assert parse_site_files(spark.createDataFrame([("f", csv)], "file_path string, content string")).first().enrollment is None


def test_members_go_by_code_point_at_every_level(spark):
    names = ["\ue000", "\U0001f600", "a", "\ud7ff", "\uffff"]
    text = json.dumps({n: {m: n for m in names} for n in names})
    want = json.dumps(json.loads(text), sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    rows = spark.createDataFrame([(text, json.dumps({"derivedSection": json.loads(text)}))], "core string, derived string")
    got = rows.select(J.canonical(F.col("core")), J.core_text(J.parse(F.col("core")), DEFAULT_SPEC), J.derived_text(J.parse(F.col("derived")), DEFAULT_SPEC)).first()
    assert got[0] == got[1] == want
    assert got[2] == json.dumps({"derivedSection": json.loads(text) | {"miscInfoModule": {}}}, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
