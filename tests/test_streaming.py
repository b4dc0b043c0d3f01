"""The landing stream against a plain-Python winner per key.  Landing rows are made up."""

import datetime as dt
import glob
import json

from pyspark.sql import functions as F

from docsync.session import rows_with_keys
from docsync.sources import landing as L
from docsync.streaming import landing as ST


def _doc(key, rev):
    return json.dumps({"protocolSection": {"identificationModule": {"nctId": key}, "rev": rev}, "derivedSection": {"miscInfoModule": {"versionHolder": "v"}}})


def _rows():
    t0 = dt.datetime(2026, 12, 24)
    rows = []
    for i in range(12):
        key = f"NCT{i % 4}"
        arrived = t0 + dt.timedelta(hours=(i * 7) % 11)  # out of order on purpose
        rows.append((f"landing/d{i}/{key}.json", i, arrived, 1, _doc(key, i)))
    rows.append(("landing/d99/bad.json", 99, t0, 1, '{"a":1,"a":2}'))
    return rows


def _expected(rows):
    best = {}
    for path, delivery, arrived, _size, content in rows:
        if L.file_reason(content, False) is not None:
            continue
        key = json.loads(content)["protocolSection"]["identificationModule"]["nctId"]
        cand = (arrived, delivery, path, 1)
        if key not in best or cand > best[key][0]:
            best[key] = (cand, content)
    return {k: v[1] for k, v in best.items()}


def _write_batches(spark, rows, path):
    df = spark.createDataFrame(rows, L.LANDING_SCHEMA)
    df.repartitionByRange(4, "delivery_id").write.parquet(path)


def test_latest_document_per_key(spark, workdir):
    rows = _rows()
    _write_batches(spark, rows, f"{workdir}/landing")
    sync = ST.start_landing_sync(spark, f"{workdir}/landing", f"{workdir}/state")
    ST.run_to_end(sync)
    got = {r["nct_id"]: r["study_record"] for r in sync.latest.read().collect()}
    assert got == _expected(rows)
    bad = spark.read.parquet(sync.quarantine_path).collect()
    assert [(r["file_path"], r["reason"]) for r in bad] == [("landing/d99/bad.json", "DUPLICATE_MEMBER")]


def test_restart_from_checkpoint_equals_one_run(spark, workdir):
    rows = _rows()
    _write_batches(spark, rows, f"{workdir}/landing")
    core = spark.createDataFrame([("NCT0", "{}")], "nct_id string, core_study_record string")
    derived = spark.createDataFrame([("NCT9", "{}")], "nct_id string, derived_section_norm_json string")
    core.write.parquet(f"{workdir}/core")
    derived.write.parquet(f"{workdir}/derived")
    first = ST.start_landing_sync(spark, f"{workdir}/landing", f"{workdir}/state", f"{workdir}/core", f"{workdir}/derived", files_per_trigger=1, available_now=False)
    import time

    deadline = time.time() + 120
    while time.time() < deadline and len([p for p in first.queries[0].recentProgress if p["numInputRows"] > 0]) < 2:
        time.sleep(0.2)
    for q in first.queries:
        q.stop()
    second = ST.start_landing_sync(spark, f"{workdir}/landing", f"{workdir}/state", f"{workdir}/core", f"{workdir}/derived")
    ST.run_to_end(second)
    expected = _expected(rows)
    got_core = {r[0]: json.loads(r[1]) for r in second.core.read().collect()}
    assert set(got_core) == set(expected)
    for key, content in expected.items():
        want = {k: v for k, v in json.loads(content).items() if k != "derivedSection"}
        assert got_core[key] == want
    got_derived = {r[0] for r in second.derived.read().collect()}
    assert got_derived == set(expected) | {"NCT9"}


def test_a_batch_of_one_file_is_dealt_to_all_cores(spark, workdir):
    spark.createDataFrame(_rows(), L.LANDING_SCHEMA).coalesce(1).write.parquet(f"{workdir}/landing")
    parts = []
    stream = ST.landing_stream(spark, f"{workdir}/landing").writeStream.foreachBatch(lambda batch, _id: parts.append(batch.rdd.getNumPartitions()))
    stream.option("checkpointLocation", f"{workdir}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    assert parts == [spark.sparkContext.defaultParallelism]


def test_a_batch_writes_only_the_rows_that_it_changes(spark, workdir, monkeypatch):
    rows = _rows()
    _write_batches(spark, rows, f"{workdir}/landing")
    stored = [(f"NCT{i}", "{}") for i in range(50)]
    spark.createDataFrame(stored, "nct_id string, core_study_record string").write.parquet(f"{workdir}/core")
    spark.createDataFrame(stored, "nct_id string, derived_section_norm_json string").write.parquet(f"{workdir}/derived")
    for after, written in ((50, 4), (2, 50)):  # later batches write the whole table now and then
        monkeypatch.setattr(ST.VersionedTable, "MERGE_AFTER", after)
        sync = ST.start_landing_sync(spark, f"{workdir}/landing", f"{workdir}/state{after}", f"{workdir}/core", f"{workdir}/derived")
        ST.run_to_end(sync)
        sizes = [spark.read.parquet(x).count() for x in glob.glob(f"{workdir}/state{after}/tables/core_records-*")]
        assert 0 < max(sizes) <= written and (after == 50 or written in sizes)
        got = {r[0]: json.loads(r[1]) for r in sync.core.read().collect()}
        want = {k: {"protocolSection": json.loads(v)["protocolSection"]} for k, v in _expected(rows).items()}
        assert got == {k: {} for k, _ in stored} | want
        assert sync.core.read().count() == len(stored)


def test_changed_content_counts_other_spellings_and_half_stored_keys_as_they_are(spark, workdir):
    rows = _rows()
    _write_batches(spark, rows, f"{workdir}/landing")
    protocol = json.loads(_expected(rows)["NCT0"])["protocolSection"]
    respelled = json.dumps({"protocolSection": dict(reversed(protocol.items()))}, indent=2)
    section = '{"derivedSection": {"miscInfoModule": {}}}'
    core = spark.createDataFrame([("NCT0", respelled), ("NCT2", "{}"), ("NCT8", "{ }")], "nct_id string, core_study_record string")
    derived = spark.createDataFrame([("NCT0", "{}"), ("NCT3", section), ("NCT9", "{ }")], "nct_id string, derived_section_norm_json string")
    core.write.parquet(f"{workdir}/core")
    derived.write.parquet(f"{workdir}/derived")
    sync = ST.start_landing_sync(spark, f"{workdir}/landing", f"{workdir}/state", f"{workdir}/core", f"{workdir}/derived")
    ST.run_to_end(sync)
    changed = ST.changed_content(sync, spark.read.parquet(f"{workdir}/core"), spark.read.parquet(f"{workdir}/derived"))
    assert {r[0]: tuple(r)[1:] for r in changed.collect()} == {
        "NCT0": (False, False, True),
        "NCT1": (True, True, True),
        "NCT2": (False, True, True),
        "NCT3": (False, True, False),
        "NCT8": (False, False, False),
        "NCT9": (False, False, False),
    }


def test_rows_of_many_keys_are_found_without_moving_the_others(spark, workdir):
    spark.range(200_000).selectExpr("'NCT' || id AS nct_id", "repeat('x', 20) AS text").write.parquet(f"{workdir}/table")
    table, keys = spark.read.parquet(f"{workdir}/table"), spark.range(0, 400_000, 100).selectExpr("'NCT' || id AS nct_id")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        for threshold in ("10m", "-1"):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
            found = rows_with_keys(table, keys, "nct_id", 4000)
            plan = found._jdf.queryExecution().executedPlan().toString()
            # Read from the top: rows are picked before any of them is moved.
            assert "BroadcastHashJoin" in plan[max(plan.find("Exchange hashpartitioning(nct_id"), 0):]
            assert found.columns == table.columns
            assert sorted(r[0] for r in found.collect()) == sorted(f"NCT{i}" for i in range(0, 200_000, 100))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
