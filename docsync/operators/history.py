"""What every study looked like over a series of full exports.

Exports repeat most documents unchanged, so they are reduced to hashes first.  Versions are found
on those alone; only the documents that begin a version are read again, and their texts cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docsync.functions import json as J
from docsync.operators import documents as D
from docsync.operators.changes import INSERT, UPDATE
from docsync.operators.checks import MANY_VERSIONS, NO_VERSION, DataGateError, raise_on_rows
from docsync.session import new_work_dir
from docsync.sources.export import is_document
from docsync.spec import DEFAULT_SPEC, SnapshotSpec


def check_exports(prints: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> None:
    """Fail naming what is wrong with any export: its members, its stamp or its keys."""
    k = spec.key_col
    bad = prints.filter(~F.col("is_document")).select(F.concat_ws(" ", "export_date", "source_file").alias(k), F.lit("NOT_ONE_JSON_OBJECT").alias("problem"))
    raise_on_rows(bad, "export members that are not one JSON object", k)
    stamps = prints.groupBy("export_date").agg(F.count_distinct("version_stamp").alias("n")).filter("n <> 1").orderBy("export_date").first()
    if stamps:
        raise DataGateError(f"{stamps.export_date}: {MANY_VERSIONS.replace('{n}', str(stamps.n)) if stamps.n else NO_VERSION}")
    per_key = prints.groupBy("export_date", k).agg(F.min("document_hash").alias("first"), F.max("document_hash").alias("last"))
    problem = F.when(F.col(k).isNull(), "MISSING").when(F.col("first") != F.col("last"), "REPEATED")
    raise_on_rows(per_key.select(F.concat_ws(" ", "export_date", k).alias(k), problem.alias("problem")).filter("problem is not null"), "keys that break an export", k)


def study_history(exports: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per study and longest run of consecutive exports with equal content.

    ``exports`` has one row per archive member and ``export_date``.  Content is the core and the
    derived component, so the stamp, JSON spelling and the order of the browse arrays make no
    version.  ``valid_from`` is the run's first export and ``valid_to`` the one after it (null for a
    run that still lasts); ``operation_type`` is ``INSERT`` where the export before lacks the study,
    else ``UPDATE``, and ``columns_to_update`` names what changed.  Content that comes back after a
    change or a gap begins a new row.
    """
    spark, k = exports.sparkSession, spec.key_col
    documents = exports.filter(is_document()).select("export_date", F.col("member_path").alias("source_file"), F.col("content").alias("study_record"))
    keyed = D.parsed(documents).select("*", J.document_key(F.col(D.DOC), spec).alias(k)).drop(D.DOC)
    path = new_work_dir(spark, "export_fingerprints")
    D.fingerprints(keyed, spec, also=("export_date", "source_file")).write.parquet(path)
    prints = spark.read.parquet(path)
    check_exports(prints, spec)

    # One row per export, also of one without documents.
    in_order = Window.orderBy("export_date")
    calendar = exports.select("export_date").distinct().select("export_date", F.row_number().over(in_order).alias("n"), F.lead("export_date").over(in_order).alias("next"))
    seen = prints.groupBy("export_date", k).agg(*(F.first(c).alias(c) for c in ("document_hash", "core_hash", "derived_hash"))).join(calendar, "export_date")

    by_study = Window.partitionBy(k).orderBy("n")
    there = F.coalesce(F.lag("n").over(by_study) == F.col("n") - 1, F.lit(False))
    changed = lambda c: ~F.col("there") | (F.lag(c).over(by_study) != F.col(c))
    steps = seen.withColumn("there", there).withColumn("core_changed", changed("core_hash")).withColumn("derived_changed", changed("derived_hash"))
    runs = (
        steps.withColumn("run", F.sum((F.col("core_changed") | F.col("derived_changed")).cast("int")).over(by_study))
        .groupBy(k, "run")
        .agg(F.min_by(F.struct("export_date", "document_hash", "there", "core_changed", "derived_changed"), "n").alias("start"), F.max_by("next", "n").alias("valid_to"))
        .select(k, "start.*", "valid_to")
    )
    texts = documents.select("export_date", F.md5("study_record").alias("document_hash"), "study_record")
    found = D.parsed(texts.join(runs, ["export_date", "document_hash"]).dropDuplicates(["export_date", "document_hash"]))
    columns = F.array(F.when(F.col("core_changed"), F.lit(spec.core_col)), F.when(F.col("derived_changed"), F.lit(spec.derived_col)))
    return found.select(
        k,
        F.col("export_date").alias("valid_from"),
        "valid_to",
        F.when(F.col("there"), UPDATE).otherwise(INSERT).alias("operation_type"),
        F.array_compact(columns).alias("columns_to_update"),
        J.core_text(F.col(D.DOC), spec).alias(spec.core_col),
        J.derived_text(F.col(D.DOC), spec).alias(spec.derived_col),
    )


def field_history(history: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """Every field that differs between one version of a study and the next.

    ``history`` is that of :func:`study_history`.  A field is an object member, at any depth outside
    arrays, whose value is not an object with members.  Returns ``nct_id, export_date, path,
    old_value, new_value``: a JSON Pointer and the JSON texts, null where the field is absent.
    """
    from docsync.operators.patches import changed_fields

    k = spec.key_col
    by_study = Window.partitionBy(k).orderBy("valid_from")
    # Only components that differ are compared.
    pairs = [
        history.select(k, F.col("valid_from").alias("export_date"), F.lag(col).over(by_study).alias("old"), F.col(col).alias("new")).filter("old <> new")
        for col in spec.component_cols
    ]
    fields = pairs[0].unionByName(pairs[1]).select(k, "export_date", F.inline(changed_fields("old", "new")))
    return fields
