"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Bytes assumed per row of a skinny key table (key text, flags, small arrays) when
# deciding whether it may be broadcast.
KEY_ROW_BYTES = 96


def work_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Intermediate tables are written there (never to a machine-local folder), so that a
    lost executor only costs a recomputation of the stage that wrote them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root and spark.sparkContext.master.startswith("local"):
        # One machine runs every task, so a folder of its own is shared by all of them.
        import tempfile

        root = tempfile.mkdtemp(prefix="docsync-work-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set: name a folder that every executor can reach")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the work root for one run of one job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def run_tag(run_id: int) -> str:
    """A name for the folders of one run.  A run that changed nothing, or stopped early, leaves its
    number to the next one, so the number alone would not do."""
    return f"{run_id}-{uuid.uuid4().hex[:8]}"


def broadcast_limit(spark: SparkSession) -> int:
    """The session's broadcast threshold in bytes, whatever unit it was set in."""
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760").lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgt]?)b?", raw).groups()
    return int(number) << 10 * " kmgt".index(unit or " ")


def fits_broadcast(spark: SparkSession, rows: int, row_bytes: int = KEY_ROW_BYTES) -> bool:
    """True when ``rows`` rows of ``row_bytes`` each stay under the broadcast threshold."""
    limit = broadcast_limit(spark)
    return limit > 0 and rows * row_bytes <= limit


def maybe_broadcast(spark: SparkSession, df: DataFrame, rows: int, row_bytes: int = KEY_ROW_BYTES) -> DataFrame:
    """``broadcast(df)`` when its counted size fits, else ``df`` for a shuffle join."""
    return F.broadcast(df) if fits_broadcast(spark, rows, row_bytes) else df


def rows_with_keys(table: DataFrame, keys: DataFrame, key: str, rows: int) -> DataFrame:
    """The rows of ``table`` whose ``key`` is among the ``rows`` keys of ``keys``, without moving the others.

    Keys that are too many to be broadcast are first broadcast as a bitmap of their hashes, of 2 to 4
    bytes a key and 16 MB at most.  It leaves few rows besides the wanted ones for the join.
    """
    spark = table.sparkSession
    if fits_broadcast(spark, rows):
        return table.join(F.broadcast(keys.select(key)), key, "left_semi")
    bits = 1 << min(max((16 * rows).bit_length(), 20), 27)
    place = F.pmod(F.xxhash64(key), F.lit(bits)) + 1
    part, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bitmap = keys.groupBy(part.alias("__part")).agg(F.bitmap_construct_agg(bit).alias("__bits"))
    byte = F.conv(F.hex(F.substring("__bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    # A semi join, as Spark would move the last join below an inner one.
    near = table.join(F.broadcast(bitmap), (part == F.col("__part")) & (F.getbit(byte, (bit % 8).cast("int")) == 1), "left_semi")
    return near.join(keys.select(key), key, "left_semi")


def row_fingerprint(cols: list[str]):
    """MD5 over the columns with length prefixes, so no two different rows can collide by
    concatenation; NULL and empty text stay distinct."""
    parts = []
    for c in cols:
        s = F.col(c).cast("string")
        parts.append(F.concat(F.coalesce(F.length(s).cast("string"), F.lit("N")), F.lit(":"), F.coalesce(s, F.lit(""))))
    return F.md5(F.concat_ws("|", *parts))


def distinct_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row of those that are identical in ``cols`` (default: all columns).

    Instead of shuffling whole rows, this finds repeated fingerprints with a skinny
    aggregation.  Rows of a file are told apart by their place in it, so a second read keeps
    the first of each; rows without such a place (not read from Parquet files) are compared
    in full, but only those whose fingerprint repeats.
    """
    fp, place = "__fp", F.struct("_metadata.file_path", "_metadata.row_index")
    tagged = df.withColumn(fp, row_fingerprint(cols or df.columns))
    if has_places(df):
        tagged = tagged.withColumn("__place", place)
        repeated = tagged.groupBy(fp).agg(F.count(F.lit(1)).alias("n"), F.min("__place").alias("__first")).filter("n > 1").drop("n")
        return tagged.join(repeated, fp, "left").filter("__first is null or __first = __place").select(*df.columns)
    repeated = tagged.groupBy(fp).count().filter("count > 1").select(fp, F.lit(True).alias("__rep"))
    marked = tagged.join(repeated, fp, "left")
    unique = marked.filter(F.col("__rep").isNull()).drop(fp, "__rep")
    copies = marked.filter(F.col("__rep")).drop(fp, "__rep").dropDuplicates(cols)
    return unique.unionByName(copies)


def has_places(df: DataFrame) -> bool:
    """Whether Spark knows from which file and row each row of ``df`` was read."""
    try:
        df.select("_metadata.file_path", "_metadata.row_index").schema
    except AnalysisException:
        return False
    return True


def spread(df: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """``df`` on all cores, for costly work on rows that lie in a few large splits of ``source``.

    ``source`` is the table that ``df`` reads (default: ``df`` itself).  Where it has a split
    for every core, nothing moves.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if (source or df).rdd.getNumPartitions() >= cores else df.repartition(cores)
