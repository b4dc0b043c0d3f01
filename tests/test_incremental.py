"""What a sync writes and what it leaves alone: buckets, catalog tables, archives, lookups.  All documents are made up."""

import json
import os
import zipfile

from docsync import jobs
from docsync.operators import documents as D
from docsync.plans import catalog as CA
from docsync.plans.diff import build_snapshot
from docsync.plans.incremental import sync_buckets, sync_exports
from docsync.plans.sync import TableState
from docsync.plans.update import update_from_archive
from docsync.sources import tables as io
from docsync.sources.buckets import HASHES, BucketedTables
from tests import bruteforce as B
from tests.test_history import WEEKS, document, exports

KEYS = ["NCT00010001", "NCT00010002", "NCT00020001", "NCT00030001", "nct00010001"]


def keyed(spark, docs):
    rows = [(f"studies/{i}.json", json.dumps(d)) for i, d in enumerate(docs)]
    return D.with_key(spark.createDataFrame(rows, "member_path string, content string"))


def files(folder):
    """Every data file with the time of its last change."""
    found = (os.path.join(d, n) for d, _, names in os.walk(folder) for n in names if n.endswith(".parquet"))
    return {f: os.stat(f).st_mtime_ns for f in found}


def contents(tables, name):
    return {r.nct_id: r[1] for r in tables.read(name).collect()}


def test_only_changed_buckets_are_written(spark, workdir):
    tables, log = BucketedTables(spark, f"{workdir}/tables"), f"{workdir}/log"
    docs = {k: document(k, "x", "one") for k in KEYS}
    first = sync_buckets(spark, keyed(spark, docs.values()), tables, f"{workdir}/1", log)
    assert {(r.table_name, r.bucket): (r.inserts, r.records, r.written) for r in first.collect()} == {
        (t, b): (n, n, True) for t in ("core_records", "derived_records") for b, n in (("NCT0001", 2), ("NCT0002", 1), ("NCT0003", 1), ("other", 1))
    }
    before = files(f"{workdir}/tables")

    docs = {k: document(k, "x", "two", ("b", "a")) for k in KEYS if k != "NCT00030001"}
    docs["NCT00010002"] = document("NCT00010002", "changed", "two")
    second = sync_buckets(spark, keyed(spark, docs.values()), tables, f"{workdir}/2", log)
    assert {(r.table_name[0], r.bucket, r.updates, r.deletions, r.records) for r in second.filter("written").collect()} == {
        ("c", "NCT0001", 1, 0, 2), ("c", "NCT0003", 0, 1, 0), ("d", "NCT0003", 0, 1, 0),
    }
    after = files(f"{workdir}/tables")
    kept = {f for f in before if "NCT0002" in f or "other" in f or ("NCT0001" in f and "derived_records" in f)}
    assert len(kept) == 2 * 3 + 1 and all(before[f] == after.get(f) for f in kept)
    assert not any(f in after for f in before if f not in kept)
    assert contents(tables, "core_records") == {k: B.canon(B.core(d)) for k, d in docs.items()}
    assert contents(tables, "derived_records") == {k: B.canon(B.derived(d)) for k, d in docs.items()}

    third = sync_buckets(spark, keyed(spark, docs.values()), tables, f"{workdir}/3", log)
    assert third.filter("written").isEmpty() and files(f"{workdir}/tables") == after
    assert [(r.run_id, r.table_name) for r in io.read_run_log(spark, log).orderBy("run_id", "table_name").collect()] == [
        (i, t) for i in (1, 2) for t in ("core_records", "derived_records")
    ]


def test_a_run_that_stopped_early_is_repeated(spark, workdir):
    tables = BucketedTables(spark, f"{workdir}/tables")
    sync_buckets(spark, keyed(spark, [document(k, "x", "one") for k in KEYS]), tables, f"{workdir}/1", f"{workdir}/log")
    old = tables.read(HASHES).select("nct_id", "core_hash", "derived_hash", "bucket").collect()
    changed = keyed(spark, [document(k, "y", "two") for k in KEYS])
    sync_buckets(spark, changed, tables, f"{workdir}/2", f"{workdir}/log")
    tables.replace(HASHES, spark.createDataFrame(old), [])  # as if the run had stopped before its last write
    again = sync_buckets(spark, changed, tables, f"{workdir}/3", f"{workdir}/log")
    assert again.filter("written").count() == 4
    assert contents(tables, "core_records") == {k: B.canon(B.core(document(k, "y", "two"))) for k in KEYS}
    assert tables.read("core_records").count() == len(KEYS)


def test_exports_are_synced_in_order(spark, workdir):
    weeks = [[document("NCT00010001", title, str(w))] for w, title in enumerate("xxy")]
    report = sync_exports(spark, exports(spark, weeks), BucketedTables(spark, f"{workdir}/tables"), workdir, f"{workdir}/log")
    core = report.filter("table_name = 'core_records'").orderBy("export_date").collect()
    assert [(r.export_date, r.inserts, r.updates, r.written) for r in core] == [(WEEKS[0], 1, 0, True), (WEEKS[1], 0, 0, False), (WEEKS[2], 0, 1, True)]
    assert sync_exports(spark, exports(spark, []), BucketedTables(spark, f"{workdir}/none"), workdir, f"{workdir}/log").isEmpty()


def test_catalog_tables_switch_in_one_step(spark, workdir):
    database = f"registry_{os.path.basename(workdir).replace('-', '_').lower()}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{workdir}/database'")
    docs = [document(k, "x", "one") for k in KEYS]
    first = CA.sync_catalog_tables(spark, keyed(spark, docs), database, f"{workdir}/out", f"{workdir}/log")
    rows = {(r.table_name, r.nct_id): json.loads(r.text) for r in CA.catalog_rows(spark, database).collect()}
    assert rows == {("studies_core", B.key_of(d)): B.core(d) for d in docs} | {("studies_derived", B.key_of(d)): B.derived(d) for d in docs}
    places = [CA._location(spark, f"{database}.{t}") for t in CA.CATALOG_NAMES.values()]
    assert len(first.applied.rewritten) == 2
    again = CA.sync_catalog_tables(spark, keyed(spark, docs), database, f"{workdir}/out", f"{workdir}/log")
    assert again.applied.rewritten == [] and io.read_run_log(spark, f"{workdir}/log").count() == 2
    docs[0] = document(KEYS[0], "y", "two")
    docs[1:] = [document(k, "x", "two") for k in KEYS[1:]]
    CA.sync_catalog_tables(spark, keyed(spark, docs), database, f"{workdir}/out", f"{workdir}/log")
    now = [CA._location(spark, f"{database}.{t}") for t in CA.CATALOG_NAMES.values()]
    assert now[0] != places[0] and now[1] == places[1]
    assert spark.table(f"{database}.studies_core").filter("core_study_record like '%\"y\"%'").count() == 1
    spark.sql(f"SHOW TBLPROPERTIES {database}.studies_core ('registry.version-holder')").filter("value = 'two'").first()[1]


def test_an_archive_is_read_synced_and_reported(spark, workdir):
    with zipfile.ZipFile(f"{workdir}/export.zip", "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("studies/", "")
        archive.writestr("readme.txt", "not a document")
        for k in KEYS:
            archive.writestr(f"studies/{k}.json", json.dumps(document(k, "x", "one")))
    state, log = TableState(f"{workdir}/core", f"{workdir}/derived"), f"{workdir}/log"
    first = update_from_archive(spark, f"{workdir}/export.zip", state, f"{workdir}/out", log)
    got = {(r.section, r.label): (r.record_count, r.percentage) for r in first.report.collect()}
    counts = {("DIFF SUMMARY", t): (n, None) for t, n in (("CORE UPSERTS", 5), ("DERIVED UPSERTS", 5), ("DELETIONS", 0), ("TOTAL UPSERTS", 5))}
    stats = {("FINAL TABLE STATISTICS", t): (5, None) for t in ("CORE TABLE", "DERIVED TABLE")}
    changes = {(f"{t} TABLE CHANGES", o): (n, None) for t in ("CORE", "DERIVED") for o, n in (("INSERT", 5), ("DELETIONS", 0))}
    assert got == counts | stats | changes | {("COLUMN CHANGE ANALYSIS", "BOTH"): (5, 100.0)}
    second = update_from_archive(spark, f"{workdir}/export.zip", first.sync.applied.state, f"{workdir}/out", log)
    got = {(r.section, r.label): (r.record_count, r.percentage) for r in second.report.collect()}
    assert got == {k: (0, None) for k in counts} | stats


def test_a_lookup_reads_only_buckets_that_can_hold_a_key(spark, workdir):
    build_snapshot(keyed(spark, [document(k, "x", "one") for k in KEYS]), f"{workdir}/snapshot")
    for f in files(f"{workdir}/snapshot"):
        if "NCT0002" in f or "NCT0003" in f:
            with open(f, "wb") as broken:
                broken.write(b"unreadable")
    wanted = spark.createDataFrame([(k,) for k in (KEYS[0], KEYS[0], KEYS[4], "NCT00019999", " NCT00010001", None)], "nct_id string")
    got = {r.nct_id: (r.found, r.study_record and json.loads(r.study_record)) for r in io.read_studies(spark, f"{workdir}/snapshot", wanted).collect()}
    found = {k: (True, document(k, "x", "one")) for k in (KEYS[0], KEYS[4])}
    assert got == found | {k: (False, None) for k in ("NCT00019999", " NCT00010001", None)}


def test_bad_files_are_listed_once_whatever_the_batches(spark, data_dir, workdir):
    from docsync.streaming import landing as ST

    rows = spark.read.parquet(f"{data_dir}/sf0.01/landing_files.parquet")
    want = sorted(map(str, jobs.quarantine_landing_files(spark, f"{data_dir}/sf0.01").collect()))
    half = rows.sample(0.5, seed=3).persist()
    half.coalesce(1).write.parquet(f"{workdir}/landing")
    run = lambda: ST.start_quarantine(spark, f"{workdir}/landing", f"{workdir}/list", f"{workdir}/checkpoint").awaitTermination()
    run()
    rows.repartition(3).write.mode("append").parquet(f"{workdir}/landing")  # late copies of the first half too
    run()
    assert sorted(map(str, ST.read_quarantine(spark, f"{workdir}/list").collect())) == want
