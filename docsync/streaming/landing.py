"""Structured Streaming over the landing feed: latest document per study, upserted
into the component tables as batches arrive.

* The source is a folder of landing batches (Parquet files of landing rows, read with
  a fixed schema, ``maxFilesPerTrigger`` files per micro-batch).
* Each micro-batch is checked once.  Its bad files join a list that names each bad file once.
* The winner per key has the largest ``(arrived_at, delivery_id, source_file, ordinal,
  study_record)``.  The best documents of a batch are held against the stored winners, so a
  late file with an earlier ``arrived_at`` can never beat a later one, whatever the order in
  which batches see them, and the result does not depend on batch boundaries.  All that the
  stream must remember lies in its tables, none of it in the memory of executors.
* Keys whose winner changed are upserted into the tables.  A batch writes only the rows that it
  changes, in a folder of its own.  A batch that is re-run after a failure overwrites its own
  folder, so nothing is applied twice.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from docsync.operators import changes as C
from docsync.operators import documents as D
from docsync.operators import merge as M
from docsync.session import maybe_broadcast, new_work_dir, row_fingerprint, rows_with_keys, spread
from docsync.sources import landing as L
from docsync.sources import tables as io
from docsync.spec import DEFAULT_SPEC, SnapshotSpec

WINNER_FIELDS = ("arrived_at", "delivery_id", "source_file", "ordinal", "study_record")


def landing_stream(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """The landing folder as a stream of landing rows, dealt to all cores: a batch may be a single file."""
    files = spark.readStream.schema(L.LANDING_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(path)
    return files.repartition(spark.sparkContext.defaultParallelism)


def winners(checked: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """The latest good document per key, of files with their ``reason``."""
    best = L.documents(checked, spec).groupBy(spec.key_col).agg(F.max(F.struct(*WINNER_FIELDS)).alias("w"))
    return best.select(spec.key_col, *[F.col(f"w.{f}").alias(f) for f in WINNER_FIELDS])


class VersionedTable:
    """A Parquet table with one folder per micro-batch that changed it, and the key as first column.

    A folder holds the rows that the batch put in the place of earlier ones.  After ``MERGE_AFTER``
    of them a batch writes the whole table, so that a long stream never reads more folders.  The
    version before batch ``b`` is made of the committed folders of earlier batches, on top of the
    initial path.  Rewriting batch ``b`` replaces its folder.
    """

    WHOLE, CHANGES, MERGE_AFTER = "b", "c", 50

    def __init__(self, spark: SparkSession, root: str, name: str, initial: str, schema):
        self.spark, self.root, self.name, self.initial, self.schema = spark, root.rstrip("/"), name, initial, schema

    def _path(self, kind: str, batch_id: int) -> str:
        return f"{self.root}/{self.name}-{kind}{batch_id:012d}"

    def _versions(self, kind: str) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return []
        out = []
        prefix = f"{self.name}-{kind}"
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if re.fullmatch(re.escape(prefix) + "[0-9]+", name) and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[len(prefix):]))
        return sorted(out)

    def _folders(self, before: int | None) -> tuple[str, list[str]]:
        """The last whole table, and the changes made to it since."""
        whole, changes = ([v for v in self._versions(kind) if before is None or v < before] for kind in (self.WHOLE, self.CHANGES))
        since = [self._path(self.CHANGES, v) for v in changes if not whole or v > whole[-1]]
        return self._path(self.WHOLE, whole[-1]) if whole else self.initial, since

    def read(self, before: int | None = None, cut: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
        """The table, or its version before a batch.

        ``cut`` picks rows by key, or shortens values, in each folder before outdated rows are sorted
        out, so that whole texts need not be moved for that.  It keeps the names of all columns.
        """
        path, since = self._folders(before)
        table = cut(io.read_table(self.spark, path, self.schema))
        if not since:
            return table
        key = self.schema.fieldNames()[0]
        changes = cut(self.spark.read.schema(T.StructType([*self.schema, T.StructField("batch", T.LongType())])).parquet(*since))
        newest = maybe_broadcast(self.spark, changes.groupBy(key).agg(F.max("batch").alias("batch")), changes.count())
        return table.join(newest, key, "left_anti").unionByName(changes.join(newest, [key, "batch"], "left_semi").drop("batch"))

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Put ``rows``, one per key, in the place of stored ones with their key."""
        rows = rows.select(*self.schema.fieldNames())
        if len(self._folders(batch_id)[1]) < self.MERGE_AFTER:
            rows.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(self._path(self.CHANGES, batch_id))
        else:
            kept = self.read(before=batch_id).join(rows, self.schema.fieldNames()[0], "left_anti")
            kept.unionByName(rows).write.mode("overwrite").parquet(self._path(self.WHOLE, batch_id))


def latest_schema(spec: SnapshotSpec = DEFAULT_SPEC):
    return T.StructType(
        [
            T.StructField(spec.key_col, T.StringType()),
            T.StructField("arrived_at", T.TimestampType()),
            T.StructField("delivery_id", T.LongType()),
            T.StructField("source_file", T.StringType()),
            T.StructField("ordinal", T.IntegerType()),
            T.StructField("study_record", T.StringType()),
        ]
    )


@dataclass
class LandingSync:
    """Handles for the streaming queries and the tables they maintain."""

    queries: list[StreamingQuery]
    latest: VersionedTable
    core: VersionedTable | None
    derived: VersionedTable | None
    quarantine_path: str


def _list_bad_files(spark: SparkSession, path: str, checked: DataFrame, batch_id: int) -> None:
    """Add the bad files of a batch to the list at ``path``, without those that earlier batches put there."""
    bad = L.quarantine(checked).distinct()
    bad = bad.withColumn("row_hash", row_fingerprint(bad.columns))
    known = spark.read.schema(QUARANTINE_SCHEMA).parquet(path).filter(F.col("batch") < batch_id).select("row_hash")
    bad.join(known, "row_hash", "left_anti").write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def _newer(latest: VersionedTable, best: DataFrame, batch_id: int, rows: int, spec: SnapshotSpec) -> DataFrame:
    """The documents of ``best``, one per key, that beat the stored winner."""
    k = spec.key_col
    held = latest.read(before=batch_id, cut=lambda stored: rows_with_keys(stored, best, k, rows))
    both = best.select(k, F.struct(*WINNER_FIELDS).alias("new")).join(held.select(k, F.struct(*WINNER_FIELDS).alias("old")), k, "left")
    return both.filter(F.col("old").isNull() | (F.col("new") > F.col("old"))).select(k, "new.*")


def _upsert_components(core: VersionedTable, derived: VersionedTable, batch: DataFrame, batch_id: int, rows: int, path: str, spec: SnapshotSpec) -> None:
    """Upsert each winner's core and derived components where they differ from the table.

    Of the stored texts only those with a key in the batch are parsed.  Those of the winners are
    parsed once and kept at ``path``.
    """
    k = spec.key_col
    split = D.split_components(spread(batch.select(k, "study_record")), spec).select(k, spec.core_col, spec.derived_col, "core_hash", "derived_hash")
    split = io.stored(split, path)
    for table, col, h in ((core, spec.core_col, "core_hash"), (derived, spec.derived_col, "derived_hash")):
        stored = C.hash_component(table.read(before=batch_id, cut=lambda stored: rows_with_keys(stored, split, k, rows)), col, spec)
        changed = split.join(maybe_broadcast(table.spark, stored, rows), k, "left").filter(~F.col(h).eqNullSafe(F.col(f"{col}_hash")))
        table.upsert(changed, batch_id)


def start_landing_sync(
    spark: SparkSession,
    landing_path: str,
    state_dir: str,
    core_path: str | None = None,
    derived_path: str | None = None,
    spec: SnapshotSpec = DEFAULT_SPEC,
    files_per_trigger: int = 1,
    available_now: bool = True,
    trigger_seconds: int = 1,
) -> LandingSync:
    """Start the landing query; with ``core_path`` and ``derived_path`` also upsert the
    winners into versioned copies of the component tables (never deleting).

    Progress lives under ``state_dir/checkpoints``; starting again with the same
    ``state_dir`` resumes from there.
    """
    latest = VersionedTable(spark, f"{state_dir}/tables", "latest", f"{state_dir}/tables/latest-initial", latest_schema(spec))
    if not io.exists(spark, latest.initial):
        io.write_empty(spark, latest.initial, latest_schema(spec))
    core = derived = None
    if core_path is not None and derived_path is not None:
        core = VersionedTable(spark, f"{state_dir}/tables", "core_records", core_path, io.core_schema(spec))
        derived = VersionedTable(spark, f"{state_dir}/tables", "derived_records", derived_path, io.derived_schema(spec))

    quarantine_path = f"{state_dir}/quarantine"
    if not io.exists(spark, quarantine_path):
        spark.createDataFrame([], QUARANTINE_SCHEMA).write.partitionBy("batch").parquet(quarantine_path)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # Plans on a batch of a stream, and cached ones, keep all shuffle partitions, however small; those on stored tables do not.
        work = new_work_dir(spark, "landing_batch")
        batch.filter(L.is_json_file()).withColumn("reason", L.landing_reason(F.col("file_path"), F.col("content"))).write.parquet(f"{work}/checked")
        checked = io.read_table(spark, f"{work}/checked", T.StructType([*L.LANDING_SCHEMA, T.StructField("reason", T.StringType())]))
        _list_bad_files(spark, quarantine_path, checked, batch_id)
        best = io.stored(winners(checked, spec), f"{work}/best")
        rows = best.count()
        if rows:
            newer = io.stored(_newer(latest, best, batch_id, rows, spec), f"{work}/newer")
            latest.upsert(newer, batch_id)
            if core is not None:
                _upsert_components(core, derived, newer, batch_id, rows, f"{work}/components", spec)

    trigger = {"availableNow": True} if available_now else {"processingTime": f"{trigger_seconds} seconds"}
    source = landing_stream(spark, landing_path, files_per_trigger)
    query = source.writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{state_dir}/checkpoints/landing").trigger(**trigger).start()
    return LandingSync([query], latest, core, derived, quarantine_path)


def changed_content(sync: LandingSync, core: DataFrame, derived: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """``nct_id, inserted, core_changed, derived_changed`` for each key of the stream's component tables.

    They are compared with ``core`` and ``derived``, the tables from which the stream started, as JSON
    values.  Only hashes of the texts are moved, and a stored text is parsed only where its hash differs.
    """
    k, spark, none = spec.key_col, core.sparkSession, F.lit(None).cast("string")
    hashed = lambda table, col: table.read(cut=lambda rows: rows.withColumn(col, F.md5(col))).select(k, col)
    now_core = hashed(sync.core, spec.core_col).select(k, F.col(spec.core_col).alias("core_hash"), none.alias("derived_hash"))
    now_derived = hashed(sync.derived, spec.derived_col).select(k, none.alias("core_hash"), F.col(spec.derived_col).alias("derived_hash"))
    now = now_core.unionByName(now_derived).withColumn("document_hash", none)
    profile = io.stored(C.key_profile(now, core, derived, spec), f"{new_work_dir(spark, 'changed_content')}/profile")
    different = profile.filter(C.differs("core") | C.differs("derived")).count()
    return C.respelled(profile, core, derived, different, spec).select(
        k,
        ((F.col("n_core") == 0) & (F.col("n_derived") == 0)).alias("inserted"),
        (~F.col("s_core").eqNullSafe(F.col("t_core"))).alias("core_changed"),
        (~F.col("s_derived").eqNullSafe(F.col("t_derived"))).alias("derived_changed"),
    )


def run_to_end(sync: LandingSync) -> None:
    for q in sync.queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


QUARANTINE_SCHEMA = "file_path string, arrived_at timestamp, reason string, row_hash string, batch long"


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """``file_path, arrived_at, reason`` of the bad files that :func:`start_quarantine` has listed."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path).select("file_path", "arrived_at", "reason")


def start_quarantine(spark: SparkSession, landing_path: str, path: str, checkpoint: str, files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """List the bad files of the landing feed at ``path``, each once with its reason.

    The list itself tells which rows were seen before, so there is no state that grows with the
    feed, and a copy counts once however late it comes.  Each batch has a folder of its own, which a
    repeated batch replaces.
    """
    if not io.exists(spark, path):
        spark.createDataFrame([], QUARANTINE_SCHEMA).write.partitionBy("batch").parquet(path)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(L.is_json_file()).withColumn("row_hash", row_fingerprint(batch.columns)).dropDuplicates(["row_hash"])
        known = spark.read.schema(QUARANTINE_SCHEMA).parquet(path).filter(F.col("batch") < batch_id).select("row_hash")
        checked = rows.join(known, "row_hash", "left_anti").withColumn("reason", L.landing_reason(F.col("file_path"), F.col("content")))
        bad = checked.filter(F.col("reason").isNotNull()).select("file_path", "arrived_at", "reason", "row_hash")
        bad.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    trigger = {"availableNow": True} if available_now else {"processingTime": "1 second"}
    source = landing_stream(spark, landing_path, files_per_trigger)
    return source.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint).trigger(**trigger).start()
