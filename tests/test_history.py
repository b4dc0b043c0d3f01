"""Versions of studies over a series of exports, all made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from docsync.operators.checks import DataGateError
from docsync.operators.history import field_history, study_history
from tests import bruteforce as B

SCHEMA = "export_date date, member_path string, byte_size long, modified_at timestamp, content string"
WEEKS = [dt.date(2026, 1, d) for d in (4, 11, 18, 25)]


def document(key, title, stamp, ids=("a", "b")):
    core = {"identificationModule": {"nctId": key}, "titles": {"brief": title, "other/one": {}}}
    return {"protocolSection": core, "derivedSection": {"miscInfoModule": {"versionHolder": stamp}, "conditionBrowseModule": {"meshes": [{"id": i} for i in ids]}}}


def exports(spark, weeks, **options):
    """``weeks`` has the documents of each week; a member that is no document comes with each."""
    rows = [(WEEKS[w], "studies/", 0, None, None) for w in range(len(weeks))]
    for w, docs in enumerate(weeks):
        rows += [(WEEKS[w], f"studies/{i}.json", 1, None, json.dumps(d, **options)) for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, SCHEMA)


def runs(rows):
    return sorted((r.nct_id, WEEKS.index(r.valid_from), r.valid_to and WEEKS.index(r.valid_to), r.operation_type, len(r.columns_to_update)) for r in rows)


def test_content_that_returns_and_gaps_begin_new_versions(spark):
    d = lambda key, title, w, *ids: document(key, title, f"stamp {w}", ids or ("a", "b"))
    table = exports(spark, [
        [d("K1", "x", 0), d("K2", "same", 0), d("K3", "gone", 0)],
        [d("K1", "y", 1), d("K2", "same", 1, "b", "a"), d("K4", "new", 1), d("K4", "new", 1)],
        [d("K1", "x", 2), d("K2", "same", 2), d("K3", "gone", 2)],
        [d("K1", "x", 3), d("K2", "same", 3, "b"), d("K3", "gone", 3)],
    ])
    history = study_history(table).persist()
    assert runs(history.collect()) == [
        ("K1", 0, 1, "INSERT", 2), ("K1", 1, 2, "UPDATE", 1), ("K1", 2, None, "UPDATE", 1),
        ("K2", 0, 3, "INSERT", 2), ("K2", 3, None, "UPDATE", 1),
        ("K3", 0, 1, "INSERT", 2), ("K3", 2, None, "INSERT", 2), ("K4", 1, 2, "INSERT", 2),
    ]
    assert history.filter("nct_id = 'K2' and valid_to is null").first().columns_to_update == ["derived_section_norm_json"]
    changes = sorted((r.nct_id, WEEKS.index(r.export_date), r.path, r.old_value, r.new_value) for r in field_history(history).collect())
    assert changes == [
        ("K1", 1, "/protocolSection/titles/brief", '"x"', '"y"'), ("K1", 2, "/protocolSection/titles/brief", '"y"', '"x"'),
        ("K2", 3, "/derivedSection/conditionBrowseModule/meshes", '[{"id":"a"},{"id":"b"}]', '[{"id":"b"}]'),
    ]


def test_names_in_a_path_are_escaped(spark):
    old, new = document("K", "x", "s"), document("K", "x", "s")
    new["protocolSection"]["titles"]["other/one"] = {"a~b": None}
    rows = field_history(study_history(exports(spark, [[old], [new]]))).collect()
    assert sorted((r.path, r.old_value, r.new_value) for r in rows) == [
        ("/protocolSection/titles/other~1one", "{}", None), ("/protocolSection/titles/other~1one/a~0b", None, "null"),
    ]


def test_every_export_can_be_rebuilt(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.001/weekly_exports.parquet")
    history = [r.asDict() for r in study_history(table).collect()]
    days = [r[0] for r in table.select("export_date").distinct().orderBy("export_date").collect()]
    for day in days:
        members = table.filter((F.col("export_date") == day) & F.col("member_path").endswith(".json") & F.col("content").isNotNull()).collect()
        docs = {B.key_of(d): (B.canon(B.core(d)), B.canon(B.derived(d))) for d in (json.loads(m.content) for m in members)}
        valid = [r for r in history if r["valid_from"] <= day and (r["valid_to"] is None or day < r["valid_to"])]
        assert len(valid) == len(docs)
        assert {r["nct_id"]: (r["core_study_record"], r["derived_section_norm_json"]) for r in valid} == docs


def test_a_bad_export_is_named(spark):
    good = document("K", "x", "s")
    with pytest.raises(DataGateError, match="2026-01-11: .*2 distinct"):
        study_history(exports(spark, [[good], [good, document("L", "x", "other")]]))
    with pytest.raises(DataGateError, match="2026-01-11 K"):
        study_history(exports(spark, [[good], [good, document("K", "other", "s")]]))
    assert study_history(exports(spark, [])).count() == 0
