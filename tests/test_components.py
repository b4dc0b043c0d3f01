import hashlib
import json

from pyspark.sql import functions as F

from docsync import jobs
from docsync.operators import documents as D
from tests import bruteforce as B


def _export(data_dir, sf="sf0.01"):
    import pandas as pd

    m = pd.read_parquet(f"{data_dir}/{sf}/export_members.parquet")
    m = m[m.member_path.str.endswith(".json") & m.content.notna()].drop_duplicates()
    return [json.loads(c) for c in m.content]


def test_split_matches_rules(spark, data_dir):
    rows = jobs.split_and_hash(spark, f"{data_dir}/sf0.01").collect()
    docs = {B.key_of(d): d for d in _export(data_dir)}
    assert len(rows) == len(docs)
    for r in rows:
        doc = docs[r["nct_id"]]
        assert r["core_study_record"] == B.canon(B.core(doc))
        assert r["derived_section_norm_json"] == B.canon(B.derived(doc))
        assert r["version_holder_json"] == B.canon(B.envelope(doc))
        assert r["core_hash"] == hashlib.md5(r["core_study_record"].encode()).hexdigest()
        assert r["derived_hash"] == hashlib.md5(r["derived_section_norm_json"].encode()).hexdigest()
        assert r["version_hash"] == hashlib.md5(r["version_holder_json"].encode()).hexdigest()


def test_components_merge_back_to_normalized_document(spark, data_dir):
    rows = jobs.split_and_hash(spark, f"{data_dir}/sf0.01").collect()
    docs = {B.key_of(d): d for d in _export(data_dir)}
    for r in rows:
        merged = B.merge_patch(B.merge_patch(json.loads(r["core_study_record"]), json.loads(r["version_holder_json"])), json.loads(r["derived_section_norm_json"]))
        doc = docs[r["nct_id"]]
        expected = dict(B.core(doc))
        section = B.derived(doc)["derivedSection"]
        stamp = B.envelope(doc)["derivedSection"]["miscInfoModule"]["versionHolder"]
        if stamp is not None:
            section["miscInfoModule"] = {**section["miscInfoModule"], "versionHolder": stamp}
        expected["derivedSection"] = B.merge_patch({}, section)
        assert B.canon(merged) == B.canon(expected)


def test_normalizing_twice_changes_nothing(spark, data_dir):
    once = jobs.normalize_derived(spark, f"{data_dir}/sf0.01")
    again = D.normalize_derived(
        once.select("nct_id", F.col("derived_section_norm_json").alias("dj")).select(
            "nct_id", F.to_json(F.try_variant_get(F.parse_json("dj"), "$.derivedSection", "variant")).alias("ds")
        ).select("nct_id", F.concat(F.lit('{"derivedSection":'), "ds", F.lit("}")).alias("study_record"))
    )
    a = {r[0]: r[1] for r in once.collect()}
    b = {r[0]: r[1] for r in again.collect()}
    assert a == b


def test_split_plan_has_no_shuffle_or_python(spark, data_dir):
    members = spark.read.parquet(f"{data_dir}/sf0.01/export_members.parquet")
    plan = D.split_components(D.with_key(members.filter("member_path like '%.json'"))) ._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_long_form_route_equals_in_place_normalisation(spark, data_dir):
    a = {r[0]: r[1] for r in jobs.attach_sorted_arrays(spark, f"{data_dir}/sf0.01").collect()}
    b = {r[0]: r[1] for r in jobs.normalize_derived(spark, f"{data_dir}/sf0.01").collect()}
    assert a == b
