"""Component tables that other jobs find by name in the session's catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync.plans.sync import SyncResult, TableState, sync_snapshot
from docsync.sources import tables as io
from docsync.spec import DEFAULT_SPEC, SnapshotSpec

CATALOG_NAMES = {"core_records": "studies_core", "derived_records": "studies_derived"}


def _location(spark: SparkSession, table: str) -> str:
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}").filter("col_name = 'Location'").first().data_type


def sync_catalog_tables(spark: SparkSession, keyed: DataFrame, database: str, out_dir: str, run_log_path: str, spec: SnapshotSpec = DEFAULT_SPEC) -> SyncResult:
    """Sync an export into ``studies_core`` and ``studies_derived`` of ``database``.

    Missing tables are made empty first.  The new contents of a table are written to a folder of
    their own in ``out_dir``; then the catalog entry changes to it in one step, so a reader sees
    either all of a sync or none of it.  A table that needs no change keeps its folder.  The
    stamp is kept in the run log and as a property of the table.
    """
    tables = {name: f"`{database}`.`{entry}`" for name, entry in CATALOG_NAMES.items()}
    for (name, table), schema in zip(tables.items(), (io.core_schema(spec), io.derived_schema(spec))):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet")

    def publish(name: str, path: str) -> None:
        spark.sql(f"ALTER TABLE {tables[name]} SET LOCATION '{path}'")
        spark.catalog.refreshTable(tables[name])

    state = TableState(*(_location(spark, table) for table in tables.values()))
    result = sync_snapshot(spark, keyed, state, out_dir, run_log_path, spec, publish=publish)
    for name in result.applied.rewritten:
        spark.sql(f"ALTER TABLE {tables[name]} SET TBLPROPERTIES ('{spec.prop('version-holder')}' = '{result.diff.version}')")
    return result


def catalog_rows(spark: SparkSession, database: str, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """``table_name, nct_id, text`` of both tables, as queries by name find them."""
    core, derived = (
        spark.table(f"`{database}`.`{entry}`").select(F.lit(entry).alias("table_name"), spec.key_col, F.col(column).alias("text"))
        for entry, column in zip(CATALOG_NAMES.values(), spec.component_cols)
    )
    return core.unionByName(derived)
