"""CSV site lists to a typed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync.sources.csv import records

SITE_FIELDS = ("nct_id", "site_name", "city", "country", "enrollment", "status", "last_updated")


def parse_site_files(files: DataFrame) -> DataFrame:
    """``file_path, content`` rows to one row per data record, typed.

    The header of each file says where its columns are; one that it lacks is NULL.  Empty cells
    are NULL; ``enrollment`` is a bigint only when the cell is a plain integer;
    ``last_updated`` is a ``yyyy-MM-dd`` date.
    """
    parsed = files.select(F.col("file_path").alias("source_file"), records("content").alias("rows")).filter(F.size("rows") > 1)
    rows = parsed.select("source_file", F.get("rows", F.lit(0)).alias("header"), F.posexplode(F.slice("rows", 2, F.size("rows") - 1)).alias("n", "row"))

    def cell(name: str) -> Column:
        value = F.get("row", F.array_position("header", F.lit(name)).cast("int") - 1)
        return F.when(value != "", value)

    typed = {name: cell(name) for name in SITE_FIELDS}
    typed["enrollment"] = F.when(typed["enrollment"].rlike(r"^[+-]?[0-9]+$"), typed["enrollment"].try_cast("bigint"))
    typed["last_updated"] = F.try_to_date(typed["last_updated"], "yyyy-MM-dd")
    return rows.select("source_file", (F.col("n") + 1).alias("record"), *(value.alias(name) for name, value in typed.items()))


def read_site_folder(spark: SparkSession, path: str) -> DataFrame:
    """Real CSV files under ``path`` as ``file_path, content`` rows, one per file."""
    text = spark.read.text(path, wholetext=True)
    return text.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("content"))


def csv_to_parquet(spark: SparkSession, src: str, dst: str) -> None:
    parse_site_files(read_site_folder(spark, src)).write.mode("errorifexists").parquet(dst)
