"""Plain-Python statements of what the jobs compute, written from the rules, for comparison."""

import json

ARRAYS = [("meshes", "id"), ("ancestors", "id"), ("browseLeaves", "id"), ("browseBranches", "abbrev")]
MODULES = ["conditionBrowseModule", "interventionBrowseModule"]


def canon(value) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def sort_array(items, key):
    def order(e):
        has = isinstance(e, dict) and key in e
        return (not has, canon(e[key]) if has else "", canon(e))

    return sorted(items, key=order)


def derived(doc, sort=True):
    section = doc.get("derivedSection")
    section = dict(section) if isinstance(section, dict) else {}
    misc = section.get("miscInfoModule")
    misc = dict(misc) if isinstance(misc, dict) else {}
    misc.pop("versionHolder", None)
    section["miscInfoModule"] = misc
    for m in MODULES:
        if m not in section:
            continue
        value = section[m]
        if value is None:
            del section[m]
            continue
        if not isinstance(value, dict):
            continue
        value = {k: v for k, v in value.items() if v is not None}
        if sort:
            for a, k in ARRAYS:
                x = value.get(a)
                if isinstance(x, list) and len(x) >= 2:
                    value[a] = sort_array(x, k)
        section[m] = value
    return {"derivedSection": section}


def core(doc):
    return {k: v for k, v in doc.items() if k != "derivedSection"}


def envelope(doc):
    section = doc.get("derivedSection")
    misc = section.get("miscInfoModule") if isinstance(section, dict) else None
    stamp = misc.get("versionHolder") if isinstance(misc, dict) else None
    return {"derivedSection": {"miscInfoModule": {"versionHolder": stamp}}}


def key_of(doc):
    node = doc
    for name in ("protocolSection", "identificationModule", "nctId"):
        node = node.get(name) if isinstance(node, dict) else None
    return node


def merge_patch(target, patch):
    if not isinstance(patch, dict):
        return patch
    out = dict(target) if isinstance(target, dict) else {}
    for k, v in patch.items():
        if v is None:
            out.pop(k, None)
        else:
            out[k] = merge_patch(out.get(k), v)
    return out


def classify(export_docs, core_rows, derived_rows):
    """export_docs: list of docs; core_rows/derived_rows: dict key -> text. Returns key -> row."""
    out = {}
    seen = set()
    for doc in export_docs:
        k = key_of(doc)
        if k in seen:
            continue
        seen.add(k)
        c, d = canon(core(doc)), canon(derived(doc))
        in_c, in_d = k in core_rows, k in derived_rows
        cc = not in_c or canon(json.loads(core_rows[k])) != c
        dc = not in_d or canon(json.loads(derived_rows[k])) != d
        if not in_c and not in_d:
            out[k] = ("INSERT", True, True, ("core_study_record", "derived_section_norm_json"))
        elif cc or dc:
            out[k] = ("UPDATE", cc, dc, tuple(n for n, f in (("core_study_record", cc), ("derived_section_norm_json", dc)) if f))
    for k in set(core_rows) | set(derived_rows):
        if k not in seen:
            in_c, in_d = k in core_rows, k in derived_rows
            out[k] = ("DELETE", in_c, in_d, tuple(n for n, f in (("core_study_record", in_c), ("derived_section_norm_json", in_d)) if f))
    return out
