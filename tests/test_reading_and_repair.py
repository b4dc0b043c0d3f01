"""Reading loose files and archives, undoing a change set, reports of a run, typed studies."""

import datetime as dt
import json
import zipfile

import pytest
from pyspark.sql import functions as F

from docsync import jobs
from docsync.operators import merge as M
from docsync.operators.documents import with_key
from docsync.operators.rebuild import reconstruct_documents
from docsync.operators.summary import study_summary
from docsync.plans.sync import TableState, sync_snapshot
from docsync.sources.export import is_document, read_zip
from docsync.sources.landing import BadFilesError, scan_documents
from docsync.sources.tables import RUN_LOG_SCHEMA

FILES = "file_path string, content string"


def test_loose_files_need_no_key_but_must_be_json(spark, data_dir):
    good = [("a.json", '{"x": 1}'), ("a.json", '{"x": 1}'), ("b.jsonl", '{"y":1}\n \n{"y":1}\n'), ("c.txt", "{")]
    found = scan_documents(spark.createDataFrame(good, FILES)).collect()
    assert sorted(map(tuple, found)) == [("a.json", '{"x": 1}'), ("b.jsonl", '{"y":1}'), ("b.jsonl", '{"y":1}')]
    # Made up for the test: a line without a key hides a truncated one; other files are cut or empty.
    bad = [("k.jsonl", '{"y":1}\n{"y":'), ("e.json", ""), ("n.json", None), ("two.json", "{} {}"), ("twice.json", '{"a":1,"a":2}')]
    with pytest.raises(BadFilesError) as e:
        scan_documents(spark.createDataFrame(good + bad, FILES))
    assert all(name in str(e.value) for name, _ in bad) and "a.json" not in str(e.value)
    with pytest.raises(BadFilesError):
        scan_documents(spark.read.parquet(f"{data_dir}/sf0.001/landing_files.parquet"))


def test_a_zip_archive_is_read_member_by_member(spark, workdir):
    path = f"{workdir}/weekly export.zip"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("d/", "")
        z.writestr("d/a.json", '{"é": 1}')
        z.writestr("d/logo.png", b"\x89PNG\xff")
    rows = read_zip(spark, path, task_bytes=1)
    assert rows.count() == 3
    assert [tuple(r) for r in rows.filter(is_document()).select("member_path", "content").collect()] == [("d/a.json", '{"é": 1}')]


def test_members_with_the_same_name_keep_their_own_text(spark, workdir):
    path = f"{workdir}/export.zip"
    with pytest.warns(UserWarning, match="Duplicate name"), zipfile.ZipFile(path, "w") as z:
        z.writestr("a.json", "{}")
        z.writestr("a.json", '{"x":1}')
    assert sorted(r.content for r in read_zip(spark, path).collect()) == ['{"x":1}', "{}"]


def test_reverting_restores_every_stored_row(spark):
    table = spark.createDataFrame([("keep", "1"), ("same", "2"), ("new text", "3"), ("gone", "4"), ("null text", None)], "nct_id string, core_study_record string")
    feed = spark.createDataFrame(
        [("same", "2", "UPSERT"), ("new text", " 3", "UPSERT"), ("gone", None, "DELETE"), ("added", "5", "UPSERT"), ("absent", None, "DELETE"), ("null text", "6", "UPSERT")],
        "nct_id string, value string, operation string",
    )
    undo = M.revert_source(table, feed, "core_study_record")
    assert sorted(map(str, undo.collect())) == sorted(
        map(str, spark.createDataFrame([("new text", "3", "UPSERT"), ("gone", "4", "UPSERT"), ("added", None, "DELETE"), ("null text", None, "UPSERT")], undo.schema).collect())
    )
    after = M.apply_changes(M.apply_changes(table, feed, "core_study_record"), undo, "core_study_record")
    assert sorted(map(str, after.collect())) == sorted(map(str, table.collect()))


def test_reverting_the_pending_changes(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    undo = jobs.revert_change_set(spark, folder)
    assert undo.groupBy("component", "nct_id").count().filter("count > 1").isEmpty()
    after = jobs.apply_change_set(spark, folder)
    for name, col in (("core_records", "core_study_record"), ("derived_records", "derived_section_norm_json")):
        stored = spark.read.parquet(f"{folder}/{name}.parquet").select("nct_id", col)
        feed = undo.filter(F.col("component") == col).select("nct_id", "value", "operation")
        back = M.apply_changes(after.filter(F.col(col).isNotNull()), feed, col)
        assert back.exceptAll(stored).isEmpty() and stored.exceptAll(back).isEmpty()


def test_a_sync_stores_its_reports_and_log(spark, workdir):
    doc = {"protocolSection": {"identificationModule": {"nctId": "N1"}}, "derivedSection": {"miscInfoModule": {"versionHolder": "2026-01-01"}}}
    members = spark.createDataFrame([("N1.json", json.dumps(doc))], "member_path string, content string")
    result = sync_snapshot(spark, with_key(members), TableState(f"{workdir}/core", f"{workdir}/derived"), f"{workdir}/out", f"{workdir}/log")
    stored = {name: spark.read.parquet(f"{workdir}/out/run-1-*/reports/{name}").count() for name in ("change_counts", "change_patterns")}
    assert stored["change_counts"] == 4 and stored["change_patterns"] >= 1
    assert spark.read.parquet(f"{workdir}/out/reports-1-*/table_stats").count() == result.applied.reports["table_stats"].count() > 0
    assert spark.read.parquet(f"{workdir}/log").count() == 2


def test_commit_metadata_comes_from_the_run_log(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = {r["table_name"]: r["properties"] for r in jobs.commit_metadata(spark, folder).collect()}
    assert set(rows) == {r["table_name"] for r in jobs.apply_plan(spark, folder).filter("apply").collect()}
    assert all(len(p) == 3 and json.dumps([name]) in p.values() for name, p in rows.items())


def test_study_summary_types(spark):
    full = {
        "hasResults": False,
        "protocolSection": {
            "identificationModule": {"briefTitle": " T "},
            "statusModule": {"overallStatus": "DONE", "startDateStruct": {"date": "2020-02-29"}},
            "designModule": {"studyType": "X", "phases": ["P2", "P1", "P2"], "enrollmentInfo": {"count": "012"}},
            "sponsorCollaboratorsModule": {"leadSponsor": {"name": "S"}},
            "conditionsModule": {"conditions": []},
            "contactsLocationsModule": {"locations": [{"country": "b"}, {"country": None}, {}, {"country": "B"}, {"country": "b"}]},
        },
    }
    odd = {"protocolSection": {"statusModule": {"startDateStruct": {"date": "2020-02"}}, "designModule": {"phases": None, "enrollmentInfo": {"count": 1.5}}}}
    rows = spark.createDataFrame([("a", json.dumps(full)), ("b", json.dumps(odd))], "nct_id string, study_record string")
    a, b = (tuple(r) for r in study_summary(rows).orderBy("nct_id").collect())
    assert a == ("a", " T ", "DONE", dt.date(2020, 2, 29), "X", ["P2", "P1", "P2"], 12, "S", [], 5, ["B", "b"], False)
    assert b == ("b", None, None, None, None, None, None, None, None, 0, [], None)


def test_documents_are_rebuilt_a_few_at_a_time(spark):
    core = spark.createDataFrame([("NCT1", '{"a":{"b":1}}')], "nct_id string, core_study_record string")
    derived = spark.createDataFrame([("NCT1", '{"a":{"c":2}}')], "nct_id string, derived_section_norm_json string")
    rebuilt = reconstruct_documents(core, derived, spark.createDataFrame([], RUN_LOG_SCHEMA))
    assert [tuple(r) for r in rebuilt.collect()] == [("NCT1", '{"a":{"b":1,"c":2}}')]
    # Arrow would bring ten thousand whole documents into a task's memory together.
    plan = rebuilt._jdf.queryExecution().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
