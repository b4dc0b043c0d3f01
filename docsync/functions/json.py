"""Column expressions over schemaless JSON documents.

Documents are parsed once into Spark's ``VariantType`` and edited through
``map<string,variant>`` so that unknown members, types and nulls survive untouched.
Text goes back out through ``to_json`` of a variant, which is the canonical spelling
used for every comparison and hash: members sorted by name, no white space outside
strings, non-ASCII written literally, integers in plain decimal.

Everything here is a JVM-side expression; nothing calls into Python.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from docsync.spec import SnapshotSpec

OBJECT = "map<string,variant>"
ARRAY = "array<variant>"


def parse(text: Column) -> Column:
    """Text to variant; NULL when the text is not one valid JSON value."""
    return F.try_parse_json(text)


def text(v: Column) -> Column:
    """Variant to canonical JSON text."""
    return F.to_json(v)


def canonical(raw: Column) -> Column:
    """Canonical spelling of JSON text; NULL when it does not parse."""
    return _let(F.to_json(F.try_parse_json(raw)), by_code_point)


def as_object(v: Column) -> Column:
    """The members of a JSON object as a map, NULL when ``v`` is not an object."""
    return F.try_variant_get(v, "$", OBJECT)


def as_array(v: Column) -> Column:
    """The elements of a JSON array, NULL when ``v`` is not an array."""
    return F.try_variant_get(v, "$", ARRAY)


def get(v: Column, path: str) -> Column:
    """The value at ``path`` as a variant; NULL when absent (JSON null stays a variant null)."""
    return F.try_variant_get(v, path, "variant")


def get_text(v: Column, path: str) -> Column:
    """The value at ``path`` as text: strings unquoted, other values as their JSON text,
    NULL when absent or JSON null."""
    return F.try_variant_get(v, path, "string")


def get_string(v: Column, path: str) -> Column:
    """The value at ``path`` only when it is a JSON string, else NULL."""
    x = get(v, path)
    return F.when(F.schema_of_variant(x) == F.lit("STRING"), F.try_variant_get(x, "$", "string"))


def empty_object_map() -> Column:
    return F.expr(f"cast(map() as {OBJECT})")


def object_of(members: Column) -> Column:
    """A ``map<string,variant>`` (or struct / array) back to a variant object."""
    return F.to_variant_object(members)


def _entries_map(entries: list[tuple[str, Column]]) -> Column:
    """Map from (name, variant-or-NULL) pairs, leaving out the NULL ones."""
    structs = [F.struct(F.lit(k).alias("key"), v.cast("variant").alias("value")) for k, v in entries]
    return F.map_from_entries(F.filter(F.array(*structs), lambda e: e["value"].isNotNull()))


def _without(members: Column, names: list[str]) -> Column:
    return F.map_filter(members, lambda k, _v: ~k.isin(*names))


# ---------------------------------------------------------------------------
# Merge patch (RFC 7386) with a patch fixed when the plan is built.
# ---------------------------------------------------------------------------


def merge_patch(target: Column, patch) -> Column:
    """Apply a constant JSON merge patch to a variant column.

    An object patch merges member by member: a null member removes the target's
    member, an object member merges recursively (into ``{}`` when the target lacks an
    object there), anything else replaces.  A non-object patch replaces the target.
    """
    if not isinstance(patch, dict):
        return F.parse_json(F.lit(json.dumps(patch)))
    members = F.coalesce(as_object(target), empty_object_map())
    kept = _without(members, list(patch))
    entries = []
    for name, value in patch.items():
        if value is None:
            continue
        if isinstance(value, dict):
            entries.append((name, merge_patch(F.try_element_at(members, F.lit(name)), value)))
        else:
            entries.append((name, F.parse_json(F.lit(json.dumps(value)))))
    if not entries:
        return object_of(kept)
    return object_of(F.map_concat(kept, _entries_map(entries)))


# ---------------------------------------------------------------------------
# Canonical text put together from its parts: nothing is built as a variant only to be printed.
# ---------------------------------------------------------------------------


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often it is used there."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _members(v: Column) -> Column:
    """The members of a JSON object as ``array<struct<key, value>>``, empty when ``v`` is not an object."""
    return F.map_entries(F.coalesce(as_object(v), empty_object_map()))


def _object_text(members: Column, value_text: Callable[[Column, Column], Column] = lambda _name, v: F.to_json(v)) -> Column:
    """The text of an object with these members, whose values are spelled by ``value_text(name, value)``."""
    spelled = F.transform(members, lambda m: F.struct(m["key"].alias("name"), value_text(m["key"], m["value"]).alias("text")))
    return _join_members(spelled)


def _join_members(spelled: Column) -> Column:
    pairs = F.transform(F.array_sort(spelled), lambda m: F.concat(F.to_json(m["name"].cast("variant")), F.lit(":"), m["text"]))
    return F.concat(F.lit("{"), F.array_join(pairs, ","), F.lit("}"))


def by_code_point(canonical_text: Column) -> Column:
    """Canonical text with the members of all objects in code-point order.

    Spark orders names by UTF-16 units, which puts characters beyond U+FFFF before U+E000 to U+FFFF.
    Only texts with such characters are spelled again, the latter led by a sign that sorts first.
    """
    lead = "\ud7ff"
    led = F.regexp_replace(canonical_text, f"([{lead}\ue000-\uffff])", f"{lead}$1")
    return F.when(canonical_text.rlike(r"[\x{10000}-\x{10FFFF}]"), F.regexp_replace(F.to_json(F.try_parse_json(led)), f"(?s){lead}(.)", "$1")).otherwise(canonical_text)


def sorted_array_text(array_value: Column, key: str) -> Column:
    """The text of a JSON array of objects, sorted by the JSON text of member ``key``.

    Keys compare as text in code-point order, quotes included, so ``"a b"`` precedes
    ``"a"`` and ``10`` precedes ``9``.  Elements without the member go last; ties go by
    the element's canonical text, and repeated elements are kept.  Arrays with fewer
    than two elements and non-arrays keep their order.
    """
    keyed = lambda elements: F.transform(
        elements, lambda e: F.struct(get(e, f"$.{key}").isNull().alias("missing"), F.to_json(get(e, f"$.{key}")).alias("k"), F.to_json(e).alias("t"))
    )
    join = lambda elements: F.concat(F.lit("["), F.array_join(F.transform(F.array_sort(keyed(elements)), lambda e: e["t"]), ","), F.lit("]"))
    return _let(as_array(array_value), lambda elements: F.when(F.size(elements) >= 2, join(elements)).otherwise(F.to_json(array_value)))


def array_keys_text(array_value: Column, key: str) -> Column:
    """The JSON texts of member ``key`` of each element, in element order (NULL for missing)."""
    return F.transform(as_array(array_value), lambda e: F.to_json(get(e, f"$.{key}")))


# ---------------------------------------------------------------------------
# Document components.
# ---------------------------------------------------------------------------


def document_key(doc: Column, spec: SnapshotSpec) -> Column:
    """The primary key as plain text, exactly as written (non-strings give their JSON text)."""
    return get_text(doc, spec.key_path)


def core_text(doc: Column, spec: SnapshotSpec) -> Column:
    """The document without its derived section; everything else untouched."""
    return _let(_object_text(F.filter(_members(doc), lambda m: m["key"] != F.lit(spec.section))), by_code_point)


def _module_text(name: str, module: Column, spec: SnapshotSpec, sort_arrays: bool, replace: dict[str, Column]) -> Column:
    def value_text(member: Column, value: Column) -> Column:
        out = F.to_json(value)
        for array, key in spec.array_keys:
            if f"{name}.{array}" in replace:
                out = F.when(member == F.lit(array), F.coalesce(replace[f"{name}.{array}"], F.to_json(value))).otherwise(out)
            elif sort_arrays:
                out = F.when(member == F.lit(array), sorted_array_text(value, key)).otherwise(out)
        return out

    kept = F.filter(_members(module), lambda m: ~F.is_variant_null(m["value"]))
    return F.when(as_object(module).isNull(), F.to_json(module)).otherwise(_object_text(kept, value_text))


def section_text(doc: Column, spec: SnapshotSpec, normalize: bool = True, sort_arrays: bool = True, replace: dict[str, Column] | None = None) -> Column:
    """The derived section without the version stamp.

    ``miscInfoModule`` stays, as ``{}`` when it held only the stamp or was missing.  With
    ``normalize``, each browse module loses its null direct members (a null module is
    dropped) and, with ``sort_arrays``, its unordered arrays are sorted.  ``replace``
    maps ``'<module>.<array>'`` to a column of already sorted array text used instead
    of sorting in place (the original array stays where that column is NULL).
    """
    modules = spec.browse_modules if normalize else ()

    def value_text(name: Column, value: Column) -> Column:
        out = F.to_json(value)
        for m in modules:
            out = F.when(name == F.lit(m), _module_text(m, value, spec, sort_arrays and replace is None, replace or {})).otherwise(out)
        unstamped = F.filter(_members(value), lambda m: m["key"] != F.lit(spec.version_member))
        return F.when(name == F.lit(spec.misc_module), _object_text(unstamped)).otherwise(out)

    members = F.filter(_members(get(doc, f"$.{spec.section}")), lambda m: ~(m["key"].isin(*modules) & F.is_variant_null(m["value"])) if modules else F.lit(True))
    spelled = F.transform(members, lambda m: F.struct(m["key"].alias("name"), value_text(m["key"], m["value"]).alias("text")))
    empty_misc = F.struct(F.lit(spec.misc_module).alias("name"), F.lit("{}").alias("text"))
    complete = _let(spelled, lambda s: F.when(F.exists(s, lambda m: m["name"] == F.lit(spec.misc_module)), s).otherwise(F.array_append(s, empty_misc)))
    return _let(_join_members(complete), by_code_point)


def derived_text(doc: Column, spec: SnapshotSpec, sort_arrays: bool = True, replace: dict[str, Column] | None = None) -> Column:
    """``{"derivedSection": D}`` with D normalized."""
    return F.concat(F.lit(f"{{{json.dumps(spec.section)}:"), section_text(doc, spec, True, sort_arrays, replace), F.lit("}"))


def envelope_text(doc: Column, spec: SnapshotSpec) -> Column:
    """``{"derivedSection":{"miscInfoModule":{"versionHolder":V}}}``, V JSON null when absent."""
    names = "".join(f"{{{json.dumps(name)}:" for name in (spec.section, spec.misc_module, spec.version_member))
    return F.concat(F.lit(names), F.coalesce(F.to_json(get(doc, spec.version_path)), F.lit("null")), F.lit("}}}"))


def version_stamp(doc: Column, spec: SnapshotSpec) -> Column:
    """The stamp as text; NULL when absent or JSON null."""
    return get_text(doc, spec.version_path)


def ends_cleanly(raw: Column) -> Column:
    """True when nothing but white space follows the first JSON value of ``raw``.

    Two probes with Spark's streaming JSON parser: wrapped as ``[raw]`` the array must
    have exactly one element, and as ``[raw,0]`` exactly two.  Any non-space tail breaks
    one of the two: a tail starting with ``]`` closes the second array early, one
    starting with ``,`` adds an element to the first, anything else is a syntax error.
    """
    wrapped_one = F.concat(F.lit("["), raw, F.lit("]"))
    wrapped_two = F.concat(F.lit("["), raw, F.lit(",0]"))
    ok = (F.json_array_length(wrapped_one) == 1) & (F.json_array_length(wrapped_two) == 2)
    return F.coalesce(ok, F.lit(False))


def is_single_object(raw: Column, parsed: Column | None = None) -> Column:
    """True when ``raw`` is exactly one JSON object with unique member names.

    ``parsed`` is ``raw`` already parsed to a variant, when the caller has it.
    """
    v = F.try_parse_json(raw) if parsed is None else parsed
    ok = v.isNotNull() & (F.schema_of_variant(v).startswith("OBJECT")) & ends_cleanly(raw)
    return F.coalesce(ok, F.lit(False))
