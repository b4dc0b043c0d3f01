"""Data gates that stop a diff before it can do damage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.session import new_work_dir
from docsync.spec import DEFAULT_SPEC, SnapshotSpec

# Messages of the version gate, one per outcome.
NO_VERSION = "not ok 1 - No versionHolder found in dataset"
ONE_VERSION = "ok 1 - Single versionHolder found: "
MANY_VERSIONS = "not ok 1 - Multiple versionHolders found ({n} distinct values)"


class DataGateError(RuntimeError):
    """Raised when input fails a gate; the message names what failed."""


def version_check(stamps: DataFrame, stamp_col: str = "version_stamp") -> DataFrame:
    """One row: ``distinct_versions, version_holder, ok, message`` over non-null stamps."""
    agg = stamps.agg(
        F.count_distinct(stamp_col).cast("bigint").alias("distinct_versions"),
        F.min(stamp_col).alias("version_holder"),
    )
    n = F.col("distinct_versions")
    message = (
        F.when(n == 0, F.lit(NO_VERSION))
        .when(n == 1, F.concat(F.lit(ONE_VERSION), F.col("version_holder")))
        .otherwise(F.format_string(MANY_VERSIONS.replace("{n}", "%d"), n))
    )
    return agg.select("distinct_versions", "version_holder", (n == 1).alias("ok"), message.alias("message"))


def require_version(stamps: DataFrame, stamp_col: str = "version_stamp", counted: tuple | None = None) -> str:
    """The export's single stamp; raises :class:`DataGateError` otherwise.

    ``counted`` is ``(distinct stamps, smallest stamp)`` when already aggregated.
    """
    if counted is None:
        row = version_check(stamps, stamp_col).first()
        n, first = row["distinct_versions"], row["version_holder"]
    else:
        n, first = counted
    if n != 1:
        raise DataGateError(NO_VERSION if n == 0 else MANY_VERSIONS.replace("{n}", str(n)))
    return first


def key_check(keyed: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """``nct_id, problem, documents`` for missing keys and keys on different documents.

    ``keyed`` holds distinct export documents (``source_file, nct_id, study_record``).
    ``MISSING`` counts the documents without a key; ``REPEATED`` counts the distinct
    texts under a key carried by more than one.
    """
    k = spec.key_col
    docs = keyed.select(k, "source_file", F.md5("study_record").alias("h"))
    missing = (
        docs.filter(F.col(k).isNull())
        .agg(F.count(F.lit(1)).alias("documents"))
        .filter(F.col("documents") > 0)
        .select(F.lit(None).cast("string").alias(k), F.lit("MISSING").alias("problem"), "documents")
    )
    repeated = (
        docs.filter(F.col(k).isNotNull())
        .groupBy(k)
        .agg(F.count_distinct("h").alias("documents"))
        .filter(F.col("documents") > 1)
        .select(k, F.lit("REPEATED").alias("problem"), "documents")
    )
    return missing.unionByName(repeated)


def raise_on_rows(problems: DataFrame, what: str, key_col: str = "nct_id") -> None:
    """Raise naming the keys of ``problems`` (one row per offending key), if any.

    The list is also left as a table in the work folder, for tools to read.
    """
    if problems.isEmpty():
        return
    path = new_work_dir(problems.sparkSession, "problems")
    problems.write.parquet(path)
    rows = problems.sparkSession.read.parquet(path).select(key_col, "problem").toLocalIterator()
    names = ", ".join(f"{r[key_col]!r} ({r['problem']})" for r in rows)
    raise DataGateError(f"{what}: {names} (listed in {path})")


def stored_key_problems(table: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """Null or repeated keys of one stored table (skinny aggregation over keys only)."""
    k = spec.key_col
    counts = table.groupBy(k).agg(F.count(F.lit(1)).alias("rows"))
    problem = F.when(F.col(k).isNull(), F.lit("STORED_NULL")).when(F.col("rows") > 1, F.lit("STORED_REPEATED"))
    return counts.select(k, problem.alias("problem")).filter(F.col("problem").isNotNull())


def require_unique_keys(table: DataFrame, name: str, spec: SnapshotSpec = DEFAULT_SPEC) -> None:
    raise_on_rows(stored_key_problems(table, spec), f"table {name} has null or repeated keys", spec.key_col)
