"""Estimates of how much an export changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.operators import changes as C
from docsync.operators import documents as D
from docsync.session import new_work_dir
from docsync.sources.export import is_document
from docsync.spec import DEFAULT_SPEC, SnapshotSpec


def change_rate(members: DataFrame, core: DataFrame, derived: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """``upsert_share, sample_keys``: the share of export documents that a diff would upsert.

    All keys are compared, by hashes alone: a sample would miss most changes when few
    documents changed.
    """
    path = new_work_dir(members.sparkSession, "profile")
    C.key_profile(D.fingerprints(D.with_key(members.filter(is_document()), spec), spec), core, derived, spec).write.parquet(path)
    profile = members.sparkSession.read.parquet(path)
    different = profile.filter(C.differs("core") | C.differs("derived")).count()
    cls = C.classify(C.respelled(profile, core, derived, different, spec), spec).filter("in_source")
    out = cls.agg(
        F.count_if(F.col("operation_type").isNotNull()).alias("u"),
        F.count(F.lit(1)).alias("n"),
    )
    share = F.when(F.col("n") > 0, F.col("u").cast("double") / F.col("n"))
    return out.select(share.alias("upsert_share"), F.col("n").cast("bigint").alias("sample_keys"))
