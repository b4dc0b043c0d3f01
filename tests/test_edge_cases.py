"""Hand-written documents for the rules on keys, ordering, nulls and stamps.

All documents here are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from docsync.operators import checks as K
from docsync.operators import documents as D
from docsync.plans import diff as PD
from docsync.sources import tables as io


def _keyed(spark, docs):
    rows = [(f"studies/f{i}.json", d if isinstance(d, str) else json.dumps(d)) for i, d in enumerate(docs)]
    df = spark.createDataFrame(rows, "source_file string, study_record string")
    return D.with_key(df.withColumnRenamed("source_file", "member_path").withColumnRenamed("study_record", "content"))


def _doc(key, derived=None, **core):
    d = {"protocolSection": {"identificationModule": {"nctId": key}, **core}}
    if derived is not None:
        d["derivedSection"] = derived
    return d


def _derived(spark, doc):
    return json.loads(D.normalize_derived(_keyed(spark, [doc])).first()["derived_section_norm_json"])


def test_key_text_order_quotes_and_missing(spark):
    meshes = [{"id": 9}, {"id": "a"}, {"term": "no id"}, {"id": 10}, {"id": "a b"}]
    out = _derived(spark, _doc("NCT1", {"conditionBrowseModule": {"meshes": meshes}}))
    ids = [e.get("id", "-") for e in out["derivedSection"]["conditionBrowseModule"]["meshes"]]
    assert ids == ["a b", "a", 10, 9, "-"]


def test_ties_keep_both_and_order_by_text(spark):
    a = {"id": "D1", "term": "y"}
    b = {"id": "D1", "term": "x"}
    one = _derived(spark, _doc("NCT1", {"conditionBrowseModule": {"meshes": [a, b]}}))
    two = _derived(spark, _doc("NCT1", {"conditionBrowseModule": {"meshes": [b, a]}}))
    assert one == two
    assert len(one["derivedSection"]["conditionBrowseModule"]["meshes"]) == 2


def test_missing_section_and_misc(spark):
    assert _derived(spark, _doc("NCT1")) == {"derivedSection": {"miscInfoModule": {}}}
    assert _derived(spark, _doc("NCT1", {})) == {"derivedSection": {"miscInfoModule": {}}}
    assert _derived(spark, _doc("NCT1", {"miscInfoModule": {"versionHolder": "x"}})) == {"derivedSection": {"miscInfoModule": {}}}


def test_null_module_and_null_members(spark):
    out = _derived(spark, _doc("NCT1", {"conditionBrowseModule": None, "interventionBrowseModule": {"meshes": None, "x": [2, 1]}}))
    assert out == {"derivedSection": {"miscInfoModule": {}, "interventionBrowseModule": {"x": [2, 1]}}}


def test_short_arrays_and_non_arrays_pass(spark):
    mod = {"meshes": [{"id": "b"}], "ancestors": [], "browseLeaves": "text"}
    out = _derived(spark, _doc("NCT1", {"conditionBrowseModule": mod}))
    assert out["derivedSection"]["conditionBrowseModule"] == mod


def test_bucket_from_key(spark):
    rows = D.with_bucket(_keyed(spark, [_doc("NCT01234567"), _doc("nct01234567"), _doc("XYZ1")])).collect()
    assert {r["nct_id"]: r["bucket"] for r in rows} == {"NCT01234567": "NCT0123", "nct01234567": "other", "XYZ1": "other"}


def test_version_gate(spark):
    def check(stamps):
        docs = [_doc(f"NCT{i}", {"miscInfoModule": {"versionHolder": s}} if s else None) for i, s in enumerate(stamps)]
        d = D.parsed(_keyed(spark, docs))
        return K.version_check(d.select(D.J.version_stamp(F.col(D.DOC), D.DEFAULT_SPEC).alias("version_stamp"))).first()

    assert not check([None])["ok"]
    assert check(["v1", None])["message"] == "ok 1 - Single versionHolder found: v1"
    assert check(["v1", "v2"])["message"] == "not ok 1 - Multiple versionHolders found (2 distinct values)"


def _empty_tables(spark):
    return spark.createDataFrame([], io.core_schema()), spark.createDataFrame([], io.derived_schema())


def test_diff_fails_on_missing_or_repeated_keys(spark, workdir):
    core, derived = _empty_tables(spark)
    stamp = {"miscInfoModule": {"versionHolder": "v"}}
    with pytest.raises(K.DataGateError):
        PD.diff_snapshot(spark, _keyed(spark, [_doc("NCT1", stamp), _doc(None, stamp)]), core, derived, f"{workdir}/a")
    with pytest.raises(K.DataGateError, match="NCT1"):
        PD.diff_snapshot(spark, _keyed(spark, [_doc("NCT1", stamp, a=1), _doc("NCT1", stamp, a=2)]), core, derived, f"{workdir}/b")


def test_diff_fails_on_trailing_text(spark, workdir):
    core, derived = _empty_tables(spark)
    good = json.dumps(_doc("NCT1", {"miscInfoModule": {"versionHolder": "v"}}))
    with pytest.raises(K.DataGateError, match="f0.json"):
        PD.diff_snapshot(spark, _keyed(spark, [good + " junk"]), core, derived, f"{workdir}/c")


def test_member_order_and_spacing_are_not_changes(spark, workdir):
    doc = _doc("NCT1", {"miscInfoModule": {"versionHolder": "v"}}, a=1, b="x")
    stored_core = spark.createDataFrame([("NCT1", '{ "protocolSection": {"b":"x", "a":1, "identificationModule":{"nctId":"NCT1"}}}')], io.core_schema())
    stored_derived = spark.createDataFrame([("NCT1", '{"derivedSection": {"miscInfoModule": {}}}')], io.derived_schema())
    result = PD.diff_snapshot(spark, _keyed(spark, [doc]), stored_core, stored_derived, f"{workdir}/d")
    assert result.change_set.upserts.count() == 0


def test_string_versus_number_is_a_change(spark, workdir):
    doc = _doc("NCT1", {"miscInfoModule": {"versionHolder": "v"}}, a=1)
    stored_core = spark.createDataFrame([("NCT1", json.dumps({"protocolSection": {"identificationModule": {"nctId": "NCT1"}, "a": "1"}}))], io.core_schema())
    stored_derived = spark.createDataFrame([("NCT1", '{"derivedSection":{"miscInfoModule":{}}}')], io.derived_schema())
    rows = PD.diff_snapshot(spark, _keyed(spark, [doc]), stored_core, stored_derived, f"{workdir}/e").change_set.upserts.collect()
    assert [(r["operation_type"], r["columns_to_update"]) for r in rows] == [("UPDATE", ["core_study_record"])]


def test_empty_export_fails_the_gate(spark, workdir):
    core = spark.createDataFrame([("NCT1", "{}")], io.core_schema())
    derived = spark.createDataFrame([("NCT1", "{}")], io.derived_schema())
    with pytest.raises(K.DataGateError, match="No versionHolder"):
        PD.diff_snapshot(spark, _keyed(spark, []), core, derived, f"{workdir}/f")
