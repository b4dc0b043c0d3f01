"""Parquet storage of snapshots, component tables, change sets and the run log.

Rules kept everywhere: tables are read with their declared schema (an empty folder is
an empty table, not an error); a job never overwrites a path it reads, it writes a new
one; a table counts as written only once Spark's commit marker is there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docsync.operators.changes import ChangeSet, deletion_schema, upsert_schema, version_schema
from docsync.spec import DEFAULT_SPEC, SnapshotSpec

S = T.StringType()

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("table_name", S),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("properties", T.MapType(S, S)),
    ]
)

CHANGE_SET_PARTS = ("upserts", "deletions", "versions")


def core_schema(spec: SnapshotSpec = DEFAULT_SPEC) -> T.StructType:
    return T.StructType([T.StructField(spec.key_col, S), T.StructField(spec.core_col, S)])


def derived_schema(spec: SnapshotSpec = DEFAULT_SPEC) -> T.StructType:
    return T.StructType([T.StructField(spec.key_col, S), T.StructField(spec.derived_col, S)])


def snapshot_schema(spec: SnapshotSpec = DEFAULT_SPEC) -> T.StructType:
    return T.StructType([T.StructField(spec.key_col, S), T.StructField("study_record", S), T.StructField("bucket", S)])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` as written to ``path``: what follows does not repeat the work above it."""
    df.write.mode("errorifexists").parquet(path)
    return read_table(df.sparkSession, path, df.schema)


def write_table(df: DataFrame, path: str, key: str) -> None:
    """Write clustered by key: files cover disjoint key ranges, rows sorted within.

    Range partitioning samples the keys, so a dense key range is split over several
    files instead of landing in one task; AQE sizes the number of files.
    """
    df.repartitionByRange(F.col(key)).sortWithinPartitions(key).write.mode("errorifexists").parquet(path)


def write_empty(spark: SparkSession, path: str, schema: T.StructType) -> None:
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)


def load_components(spark: SparkSession, core_path: str, derived_path: str, spec: SnapshotSpec = DEFAULT_SPEC) -> tuple[DataFrame, DataFrame]:
    """The two component tables, each created empty with its declared schema if missing.

    An existing table is read as it is and never rewritten here.
    """
    for path, schema in ((core_path, core_schema(spec)), (derived_path, derived_schema(spec))):
        if not exists(spark, path):
            write_empty(spark, path, schema)
    return read_table(spark, core_path, core_schema(spec)), read_table(spark, derived_path, derived_schema(spec))


def write_snapshot(snapshot: DataFrame, path: str, spec: SnapshotSpec = DEFAULT_SPEC) -> None:
    """One folder per bucket, rows sorted by key in each file, bounded row groups.

    Range partitioning on ``(bucket, key)`` spreads a large bucket over several tasks
    and files instead of one, so an uneven bucket cannot stall the write.
    """
    k = spec.key_col
    (
        snapshot.select(k, "study_record", "bucket")
        .repartitionByRange("bucket", k)
        .sortWithinPartitions("bucket", k)
        .write.mode("errorifexists")
        .option("parquet.block.row.count.limit", str(spec.row_group_rows))
        .partitionBy("bucket")
        .parquet(path)
    )


def read_snapshot(spark: SparkSession, path: str, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """All buckets of a snapshot as one table; an empty snapshot is an empty table."""
    return spark.read.schema(snapshot_schema(spec)).parquet(path)


def read_studies(spark: SparkSession, path: str, wanted: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """``nct_id, found, study_record`` for each key of ``wanted (nct_id)``, from a written snapshot.

    Only buckets that can hold a wanted key are read.  Their list goes into the scan as it is: there
    are no more than ten thousand buckets, whatever the number of keys.  Null keys are never found.
    """
    from docsync.operators.documents import with_bucket

    k = spec.key_col
    keys = with_bucket(wanted.select(k).distinct(), spec)
    buckets = [r.bucket for r in keys.select("bucket").distinct().collect()]
    held = read_snapshot(spark, path, spec).filter(F.col("bucket").isin(buckets)).select("bucket", k, "study_record", F.lit(True).alias("found"))
    return keys.join(held, ["bucket", k], "left").select(k, F.coalesce("found", F.lit(False)).alias("found"), "study_record")


def write_change_set(cs: ChangeSet, path: str) -> None:
    cs.upserts.write.mode("errorifexists").parquet(f"{path}/upserts")
    cs.deletions.write.mode("errorifexists").parquet(f"{path}/deletions")
    cs.versions.write.mode("errorifexists").parquet(f"{path}/versions")


def read_change_set(spark: SparkSession, path: str, spec: SnapshotSpec = DEFAULT_SPEC) -> ChangeSet:
    """Read the three parts with their declared schemas; a missing part is an error."""
    missing = [p for p in CHANGE_SET_PARTS if not committed(spark, f"{path}/{p}")]
    if missing:
        raise FileNotFoundError(f"change set at {path} is missing: {', '.join(missing)}")
    return ChangeSet(
        read_table(spark, f"{path}/upserts", upsert_schema(spec)),
        read_table(spark, f"{path}/deletions", deletion_schema(spec)),
        read_table(spark, f"{path}/versions", version_schema(spec)),
    )


def write_reports(spark: SparkSession, reports: dict[str, DataFrame], path: str) -> dict[str, DataFrame]:
    """Store each report of a run under its name, and return them as stored."""
    for name, report in reports.items():
        report.write.mode("errorifexists").parquet(f"{path}/{name}")
    return {name: spark.read.parquet(f"{path}/{name}") for name in reports}


def read_run_log(spark: SparkSession, path: str) -> DataFrame:
    if not exists(spark, path):
        return spark.createDataFrame([], RUN_LOG_SCHEMA)
    return read_table(spark, path, RUN_LOG_SCHEMA)


def append_run_log(spark: SparkSession, path: str, rows: DataFrame, run_id: int) -> None:
    """Append ``table_name, properties`` rows under one new run id, stamped now."""
    out = rows.select(
        F.lit(run_id).cast("bigint").alias("run_id"),
        "table_name",
        F.current_timestamp().alias("committed_at"),
        "properties",
    )
    out.write.mode("append").parquet(path)


def next_run_id(spark: SparkSession, path: str) -> int:
    last = read_run_log(spark, path).agg(F.max("run_id")).first()[0]
    return 1 if last is None else int(last) + 1
