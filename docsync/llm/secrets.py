"""A scan for credentials that never reads the same content twice.

Every version of a file is named by the SHA-256 of its text, a blob.  A ledger holds what
each version of the rules has found in each blob, nothing included, so a later run scans only
pairs of blob and rules that the ledger lacks.  Findings then join back to all paths.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsync.llm.storage import stored
from docsync.session import new_work_dir


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern, of which ``group`` must have ``least`` characters to count."""

    kind: str
    pattern: str
    group: int
    least: int


#: Matches are taken from the left and do not overlap; a short one still uses up its text.
RULES = (
    Rule("assign", r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
)
SPANS = "array<struct<start:int,kind:string,end:int>>"
#: Columns of the ledger.  Given when reading, as a run that stopped early leaves a folder without files.
LEDGER = f"blob string, spans {SPANS}, rules string"


def rules_version(rules: tuple[Rule, ...]) -> str:
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def find_spans(text: str, rules: tuple[Rule, ...] = RULES) -> list[dict]:
    """The secrets in a text as character spans, by start, then in the order of the rules."""
    found = [
        (m.start(), i, m.end())
        for i, rule in enumerate(rules)
        for m in re.finditer(_fast(rule), text)
        if m.end(rule.group) - m.start(rule.group) >= rule.least
    ]
    return [{"start": s, "kind": rules[i].kind, "end": e} for s, i, e in sorted(found)]


def _fast(rule: Rule) -> str:
    """A bare run of characters can ask for its length at once, which saves most matches."""
    return f"{rule.pattern[:-1]}{{{rule.least},}}" if rule.group == 0 and re.fullmatch(r"\[[^]]+\]\+", rule.pattern) else rule.pattern


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``versions (path, text)`` with the columns ``blob`` and ``spans`` in place of ``text``.

    ``ledger`` is a folder that the first run makes and later runs extend.  A null text is
    an empty one.  Each row gives a row, repeated or not, with all other columns but those
    of the two names.
    """
    spark, version = versions.sparkSession, rules_version(rules)
    named = versions.drop("blob", "spans").withColumn("text", F.coalesce("text", F.lit(""))).withColumn("blob", F.sha2("text", 256))
    try:
        known = spark.read.schema(LEDGER).parquet(ledger).where(F.col("rules") == version).select("blob")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        known = spark.createDataFrame([], "blob string")
    # One text per blob moves; copies meet before the shuffle.
    unseen = named.groupBy("blob").agg(F.first("text").alias("text")).join(known, "blob", "left_anti")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({
                "blob": batch.column(0),
                "spans": pa.array([find_spans(t.as_py(), rules) for t in batch.column(1)], pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))),
            })

    unseen.mapInArrow(run, f"blob string, spans {SPANS}").withColumn("rules", F.lit(version)).write.mode("append").parquet(ledger)
    findings = spark.read.schema(LEDGER).parquet(ledger).where((F.col("rules") == version) & (F.size("spans") > 0)).select("blob", "spans")
    # Runs at the same time may both have scanned a blob.  Stored, the join can split a hot one.
    findings = stored(findings.dropDuplicates(["blob"]), "findings")
    return named.drop("text").join(findings, "blob", "left").withColumn("spans", F.coalesce("spans", F.array().cast(SPANS)))


def spans_text(spans: str) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark, folder: str) -> DataFrame:
    """Which documents hold credentials, of what kinds and where?"""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return scan_versions(docs, new_work_dir(spark, "ledger")).select(
        "doc_id",
        *(count(rule.kind).alias(f"n_{rule.kind}") for rule in RULES),
        F.sha2(spans_text("spans"), 256).alias("base_sha256"),
        spans_text("spans").alias("spans"),
    )
