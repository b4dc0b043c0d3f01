"""Component tables in one folder per storage bucket, with the hashes of their contents beside them.

A write replaces whole buckets and leaves the files of all others alone (Spark's dynamic partition
overwrite).  The hash table is written last: a run that stops before leaves old hashes, so the next
one finds the same changes and writes the same buckets again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync.sources import tables as io
from docsync.spec import DEFAULT_SPEC, SnapshotSpec

HASHES = "component_hashes"


class BucketedTables:
    """The tables ``core_records``, ``derived_records`` and ``component_hashes`` under one folder."""

    def __init__(self, spark: SparkSession, path: str, spec: SnapshotSpec = DEFAULT_SPEC):
        self.spark, self.path, self.spec = spark, path.rstrip("/"), spec
        k = spec.key_col
        self.columns = {
            "core_records": f"{k} string, {spec.core_col} string",
            "derived_records": f"{k} string, {spec.derived_col} string",
            HASHES: f"{k} string, core_hash string, derived_hash string",
        }

    def read(self, name: str, buckets: list[str] | None = None) -> DataFrame:
        """A table, or only these buckets of it; one that was never written is empty."""
        schema, path = f"{self.columns[name]}, bucket string", f"{self.path}/{name}"
        if not io.exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(path).filter(F.col(self.spec.key_col).isNotNull())
        return rows if buckets is None else rows.filter(F.col("bucket").isin(buckets))

    def replace(self, name: str, rows: DataFrame, emptied: list[str]) -> None:
        """Replace the buckets that ``rows`` has, and those that are ``emptied``.

        A bucket without rows would be left as it was, so an emptied one gets a row without a key,
        which :meth:`read` leaves out.
        """
        k = self.spec.key_col
        if emptied:
            blank = self.spark.createDataFrame([(b,) for b in emptied], "bucket string")
            rows = rows.unionByName(blank, allowMissingColumns=True)
        ordered = rows.repartitionByRange("bucket", k).sortWithinPartitions("bucket", k)
        ordered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(f"{self.path}/{name}")
