"""A typed table of the studies, for analysts who do not want to read JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsync.functions import json as J
from docsync.operators.documents import DOC, parsed
from docsync.spec import DEFAULT_SPEC, SnapshotSpec


def _integer(v: Column) -> Column:
    """A JSON integer, or a string of digits, as a bigint; else NULL."""
    digits = F.try_variant_get(v, "$", "string")
    kind = F.schema_of_variant(v)
    return F.when((kind == "BIGINT") | ((kind == "STRING") & digits.rlike(r"\A[0-9]+\z")), digits.try_cast("bigint"))


def _date(text: Column) -> Column:
    return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))


def study_summary(keyed: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per document of ``keyed``: title, status, design, sponsor, conditions and places.

    Members that are absent, null or of another type give NULL; a document without places
    has 0 ``locations`` and no ``countries``.
    """
    doc = F.col(DOC)
    text = lambda path: J.get_string(doc, f"$.protocolSection.{path}")
    texts = lambda path: F.try_variant_get(doc, f"$.protocolSection.{path}", "array<string>")
    places = J.as_array(J.get(doc, "$.protocolSection.contactsLocationsModule.locations"))
    countries = F.filter(F.transform(places, lambda p: J.get_string(p, "$.country")), lambda c: c.isNotNull())
    results = J.get(doc, "$.hasResults")
    return parsed(keyed).select(
        spec.key_col,
        text("identificationModule.briefTitle").alias("brief_title"),
        text("statusModule.overallStatus").alias("overall_status"),
        _date(text("statusModule.startDateStruct.date")).alias("start_date"),
        text("designModule.studyType").alias("study_type"),
        texts("designModule.phases").alias("phases"),
        _integer(J.get(doc, "$.protocolSection.designModule.enrollmentInfo.count")).alias("enrollment"),
        text("sponsorCollaboratorsModule.leadSponsor.name").alias("lead_sponsor"),
        texts("conditionsModule.conditions").alias("conditions"),
        F.coalesce(F.array_size(places), F.lit(0)).cast("bigint").alias("locations"),
        F.coalesce(F.array_sort(F.array_distinct(countries)), F.array().cast("array<string>")).alias("countries"),
        F.when(F.schema_of_variant(results) == "BOOLEAN", F.try_variant_get(results, "$", "boolean")).alias("has_results"),
    )
