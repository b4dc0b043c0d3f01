"""Analyses of an export against the stored state: who and what changed, and where.

Each analysis projects the few values it needs map-side (a status, a sponsor, a set
of element keys, per-unit hashes) before any join or grouping, so shuffles carry
small rows, and hot groups (a sponsor or term holding a large share of studies) are
counted with partial aggregation instead of being collected into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsync.functions import json as J
from docsync.operators.documents import DOC, bucket_of, parsed
from docsync.session import KEY_ROW_BYTES, maybe_broadcast
from docsync.spec import DEFAULT_SPEC, SnapshotSpec

SPONSOR_PATH = "$.protocolSection.sponsorCollaboratorsModule.leadSponsor.name"
STATUS_PATH = "$.protocolSection.statusModule.overallStatus"
LOCATIONS_PATH = "$.protocolSection.contactsLocationsModule.locations"
PROTOCOL = "protocolSection"


def key_text(v: Column) -> Column:
    """An element key as text: strings unquoted, other values as their JSON text."""
    return F.when(F.schema_of_variant(v) == F.lit("STRING"), F.try_variant_get(v, "$", "string")).otherwise(J.text(v))


def value_at(docs: DataFrame, text_col: str, path: str, name: str, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """``key, name``: the string at ``path`` of each document (NULL when absent)."""
    return parsed(docs, text_col).select(spec.key_col, J.get_string(F.col(DOC), path).alias(name))


def changes_per_group(rows: DataFrame, group: Column, name: str) -> DataFrame:
    """``name, inserts, updates, deletions`` over diff rows carrying a group value."""
    return rows.groupBy(group.alias(name)).agg(
        F.count_if(F.col("operation_type") == "INSERT").cast("bigint").alias("inserts"),
        F.count_if(F.col("operation_type") == "UPDATE").cast("bigint").alias("updates"),
        F.count_if(F.col("operation_type") == "DELETE").cast("bigint").alias("deletions"),
    )


def changes_per_sponsor(diff_rows: DataFrame, keyed: DataFrame, core: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """Inserts, updates and deletions per lead sponsor: the export's sponsor for upserts,
    the stored core's for deletions."""
    k = spec.key_col
    n = diff_rows.count()
    changed = maybe_broadcast(diff_rows.sparkSession, diff_rows.select(k, "operation_type"), n, KEY_ROW_BYTES)
    src = value_at(keyed, "study_record", SPONSOR_PATH, "sponsor", spec).join(changed.filter(F.col("operation_type") != "DELETE"), k)
    src = src.dropDuplicates([k])
    stored = value_at(core.withColumnRenamed(spec.core_col, "study_record"), "study_record", SPONSOR_PATH, "sponsor", spec)
    dels = changed.filter(F.col("operation_type") == "DELETE").join(stored, k, "left")
    return changes_per_group(src.unionByName(dels), F.col("sponsor"), "sponsor")


def changes_per_bucket(diff_rows: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    return changes_per_group(diff_rows, bucket_of(F.col(spec.key_col), spec), "bucket")


def terms(keyed: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC, array: str = "meshes") -> DataFrame:
    """``nct_id, module, term_id`` for mesh elements that are objects with a non-null id."""
    d = parsed(keyed)
    modules = [("condition", "conditionBrowseModule"), ("intervention", "interventionBrowseModule")]
    entries = F.array(
        *[F.struct(F.lit(label).alias("module"), J.as_array(J.get(F.col(DOC), f"$.{spec.section}.{m}.{array}")).alias("a")) for label, m in modules]
    )
    per_module = d.select(spec.key_col, F.inline(entries))
    elements = per_module.select(spec.key_col, "module", F.explode("a").alias("e"))
    ident = J.get(F.col("e"), "$.id")
    return elements.filter(ident.isNotNull() & ~F.is_variant_null(ident)).select(spec.key_col, "module", key_text(ident).alias("term_id"))


def term_study_counts(keyed: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    return terms(keyed, spec).groupBy("module", "term_id").agg(F.count_distinct(spec.key_col).cast("bigint").alias("studies"))


def _key_sets(doc: Column, spec: SnapshotSpec) -> Column:
    """Per array path, the distinct element keys (text) of a document's browse arrays."""
    items = []
    for m, a, key in spec.array_paths:
        arr = J.as_array(J.get(doc, f"$.{spec.section}.{m}.{a}"))
        keys = F.transform(F.coalesce(arr, F.array().cast("array<variant>")), lambda e: F.when(~F.is_variant_null(J.get(e, f"$.{key}")), key_text(J.get(e, f"$.{key}"))))
        items.append(F.struct(F.lit(f"{m}.{a}").alias("array_path"), F.array_distinct(F.filter(keys, lambda x: x.isNotNull())).alias("keys")))
    return F.array(*items)


def _once(table: DataFrame, col: str, spec: SnapshotSpec) -> DataFrame:
    """A stored table with one row per key, should its keys repeat."""
    return table.groupBy(spec.key_col).agg(F.max(col).alias(col))


def term_changes(keyed: DataFrame, derived: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """Browse-array element keys added or removed, per key and array path."""
    k = spec.key_col
    new = parsed(keyed).select(k, _key_sets(F.col(DOC), spec).alias("new")).dropDuplicates([k])
    old = parsed(_once(derived, spec.derived_col, spec), spec.derived_col).select(k, _key_sets(F.col(DOC), spec).alias("old"))
    both = new.join(old, k)
    pairs = both.select(k, F.inline(F.arrays_zip(F.col("new"), F.col("old"))))
    diffs = pairs.select(
        k,
        F.col("new.array_path").alias("array_path"),
        F.array_except("new.keys", "old.keys").alias("added"),
        F.array_except("old.keys", "new.keys").alias("removed"),
    )
    added = diffs.select(k, "array_path", F.explode("added").alias("element_key"), F.lit("ADDED").alias("change"))
    removed = diffs.select(k, "array_path", F.explode("removed").alias("element_key"), F.lit("REMOVED").alias("change"))
    return added.unionByName(removed)


def core_units(doc: Column, spec: SnapshotSpec) -> Column:
    """``map<unit, hash>``: each protocol module and each other core member."""
    members = F.map_filter(F.coalesce(J.as_object(doc), J.empty_object_map()), lambda key, _v: key != F.lit(spec.section))
    protocol = J.as_object(F.try_element_at(members, F.lit(PROTOCOL)))
    rest = F.map_filter(members, lambda key, _v: (key != F.lit(PROTOCOL)) | protocol.isNull())
    units = F.concat(
        F.transform(F.map_entries(F.coalesce(protocol, J.empty_object_map())), lambda e: F.struct(F.concat(F.lit(PROTOCOL + "."), e["key"]).alias("unit"), F.md5(J.text(e["value"])).alias("hash"))),
        F.transform(F.map_entries(rest), lambda e: F.struct(e["key"].alias("unit"), F.md5(J.text(e["value"])).alias("hash"))),
    )
    return F.map_from_entries(units)


def module_changes(keyed: DataFrame, core: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """Per key held by both: each core unit ADDED, REMOVED or CHANGED (as JSON values)."""
    k = spec.key_col
    new = parsed(keyed).select(k, core_units(F.col(DOC), spec).alias("a")).dropDuplicates([k])
    old = parsed(_once(core, spec.core_col, spec), spec.core_col).select(k, core_units(F.col(DOC), spec).alias("b"))
    both = new.join(old, k)
    units = both.select(k, "a", "b", F.explode(F.array_distinct(F.concat(F.map_keys("a"), F.map_keys("b")))).alias("unit"))
    a, b = F.try_element_at("a", F.col("unit")), F.try_element_at("b", F.col("unit"))
    change = F.when(b.isNull(), F.lit("ADDED")).when(a.isNull(), F.lit("REMOVED")).when(a != b, F.lit("CHANGED"))
    return units.select(k, "unit", change.alias("change")).filter(F.col("change").isNotNull())


def status_transitions(keyed: DataFrame, core: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    k = spec.key_col
    new = value_at(keyed, "study_record", STATUS_PATH, "new_status", spec).dropDuplicates([k])
    old = value_at(core.withColumnRenamed(spec.core_col, "study_record"), "study_record", STATUS_PATH, "old_status", spec)
    both = new.join(old, k)
    moved = both.filter(~F.col("old_status").eqNullSafe(F.col("new_status")))
    return moved.groupBy("old_status", "new_status").agg(F.count_distinct(k).cast("bigint").alias("studies"))


def key_file_mismatch(keyed: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    file_key = F.regexp_replace(F.regexp_extract("source_file", r"([^/]*)$", 1), r"\.json$", "")
    k = F.col(spec.key_col)
    rows = keyed.select(F.col("source_file").alias("member_path"), spec.key_col, file_key.alias("fk"))
    return rows.filter(k.isNull() | (k != F.col("fk"))).select("member_path", spec.key_col).distinct()


def partial_state_keys(core: DataFrame, derived: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    k = spec.key_col
    stacked = core.select(k, F.lit(1).alias("c"), F.lit(0).alias("d")).unionByName(derived.select(k, F.lit(0).alias("c"), F.lit(1).alias("d")))
    per_key = stacked.filter(F.col(k).isNotNull()).groupBy(k).agg(F.max("c").alias("c"), F.max("d").alias("d"))
    held = F.when(F.col("c") == 1, F.lit("core_records")).otherwise(F.lit("derived_records"))
    return per_key.filter((F.col("c") + F.col("d")) == 1).select(k, held.alias("held_by"))


def noise_suppressed_keys(keyed: DataFrame, derived: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """Keys whose stored derived component equals the normalized one but would not
    without sorting, with how many of the browse arrays the sort reorders."""
    k = spec.key_col
    d = parsed(keyed)
    doc = F.col(DOC)
    reordered = F.lit(0)
    for m, a, key in spec.array_paths:
        x = J.get(doc, f"$.{spec.section}.{m}.{a}")
        reordered = reordered + F.when(J.sorted_array_text(x, key) != J.text(x), 1).otherwise(0)
    src = d.select(
        k,
        F.md5(J.derived_text(doc, spec)).alias("n"),
        F.md5(J.derived_text(doc, spec, sort_arrays=False)).alias("r"),
        reordered.cast("int").alias("reordered_arrays"),
    ).dropDuplicates([k])
    stored = _once(derived, spec.derived_col, spec).select(k, F.md5(J.canonical(F.col(spec.derived_col))).alias("t"))
    both = src.join(stored, k)
    return both.filter((F.col("n") == F.col("t")) & (F.col("r") != F.col("t"))).select(k, "reordered_arrays")


def array_order_audit(arrays: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """Per array path: how many extracted arrays there are and how many are out of order."""
    v = J.parse(F.col("array_data"))
    sorted_text = None
    for array, key in spec.array_keys:
        cond = F.col("array_path").endswith(f".{array}")
        s = J.sorted_array_text(v, key)
        sorted_text = F.when(cond, s) if sorted_text is None else sorted_text.when(cond, s)
    rows = arrays.select("array_path", (sorted_text != J.text(v)).alias("out_of_order"))
    return rows.groupBy("array_path").agg(
        F.count(F.lit(1)).cast("bigint").alias("documents"), F.count_if("out_of_order").cast("bigint").alias("out_of_order")
    )


def _entries(v: Column) -> Column:
    return F.map_entries(F.coalesce(J.as_object(v), J.empty_object_map()))


def member_paths(doc: Column, depth: int = 3) -> Column:
    """Dotted member names from the top-level object down to ``depth`` levels through
    nested objects (arrays are not entered)."""
    level = F.transform(_entries(doc), lambda e: F.struct(e["key"].alias("name"), e["value"].alias("v")))
    names = F.transform(level, lambda p: p["name"])
    for _ in range(depth - 1):
        level = F.flatten(
            F.transform(
                level,
                lambda p: F.transform(_entries(p["v"]), lambda e: F.struct(F.concat(p["name"], F.lit("."), e["key"]).alias("name"), e["value"].alias("v"))),
            )
        )
        names = F.concat(names, F.transform(level, lambda p: p["name"]))
    return names


def json_path_inventory(keyed: DataFrame, depth: int = 3) -> DataFrame:
    d = parsed(keyed)
    paths = d.select(F.explode(F.array_distinct(member_paths(F.col(DOC), depth))).alias("path"))
    return paths.groupBy("path").agg(F.count(F.lit(1)).cast("bigint").alias("documents"))


def deletion_share(keyed: DataFrame, core: DataFrame, derived: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    k = spec.key_col
    stored = core.select(k).unionByName(derived.select(k)).filter(F.col(k).isNotNull()).select(k, F.lit(1).alias("st"), F.lit(0).alias("ex"))
    export = keyed.select(k).filter(F.col(k).isNotNull()).select(k, F.lit(0).alias("st"), F.lit(1).alias("ex"))
    per_key = stored.unionByName(export).groupBy(k).agg(F.max("st").alias("st"), F.max("ex").alias("ex"))
    out = per_key.agg(
        F.count_if(F.col("st") == 1).cast("bigint").alias("stored_keys"),
        F.count_if(F.col("ex") == 1).cast("bigint").alias("export_keys"),
        F.count_if((F.col("st") == 1) & (F.col("ex") == 0)).cast("bigint").alias("deletions"),
    )
    share = F.when(F.col("stored_keys") > 0, F.col("deletions").cast("double") / F.col("stored_keys"))
    return out.select("*", share.alias("share"))


def bucket_sizes(keyed: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    rows = keyed.select(bucket_of(F.col(spec.key_col), spec).alias("bucket"), F.octet_length("study_record").alias("b"))
    return rows.groupBy("bucket").agg(F.count(F.lit(1)).cast("bigint").alias("documents"), F.sum("b").cast("bigint").alias("bytes"))


def locations_count(core: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """``key, core_locations``: elements of the stored core's locations array (0 if absent)."""
    d = parsed(core, spec.core_col)
    n = F.coalesce(F.size(J.as_array(J.get(F.col(DOC), LOCATIONS_PATH))), F.lit(0))
    return d.select(spec.key_col, n.cast("bigint").alias("core_locations"))


def sites_vs_locations(sites: DataFrame, core: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    k = spec.key_col
    counts = sites.filter(F.col(k).isNotNull()).groupBy(k).agg(F.count(F.lit(1)).cast("bigint").alias("csv_sites"))
    locs = locations_count(core, spec).groupBy(k).agg(F.max("core_locations").alias("core_locations"))
    return counts.join(locs, k, "left").select(k, "csv_sites", "core_locations")
