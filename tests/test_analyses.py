"""The analyses against plain-Python versions of their rules, over whole tables."""

import csv
import io
import json
import math
from collections import Counter, defaultdict
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from docsync import jobs
from tests import bruteforce as B

SPONSOR = ("protocolSection", "sponsorCollaboratorsModule", "leadSponsor", "name")
STATUS = ("protocolSection", "statusModule", "overallStatus")
PATHS = [(m, a, k) for m in B.MODULES for a, k in B.ARRAYS]


def at(doc, path):
    for name in path:
        doc = doc.get(name) if isinstance(doc, dict) else None
    return doc


def text(value):
    return value if isinstance(value, str) else B.canon(value)


class Tables:
    """The tables of a folder as Python values."""

    def __init__(self, spark, folder):
        read = lambda name: list({str(r): r.asDict() for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()}.values())
        self.members = [m for m in read("export_members") if m["member_path"].endswith(".json") and m["content"] is not None]
        self.docs = {B.key_of(d): d for d in (json.loads(m["content"]) for m in self.members)}
        self.core = {r["nct_id"]: json.loads(r["core_study_record"]) for r in read("core_records")}
        self.derived = {r["nct_id"]: json.loads(r["derived_section_norm_json"]) for r in read("derived_records")}
        self.sites, self.run_log = read("site_csv_files"), read("run_log")
        texts = lambda table: {k: json.dumps(v) for k, v in table.items()}
        self.changes = {k: v[0] for k, v in B.classify(list(self.docs.values()), texts(self.core), texts(self.derived)).items()}

    def arrays(self):
        for key, doc in self.docs.items():
            for m, a, name in PATHS:
                items = at(doc, ("derivedSection", m, a))
                if isinstance(items, list) and len(items) > 1:
                    yield key, f"{m}.{a}", items, B.sort_array(items, name)


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return Tables(spark, f"{data_dir}/sf0.01")


@pytest.fixture()
def run(spark, data_dir):
    """The rows of a job, as a count of each."""
    return lambda job: Counter(tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in job(spark, f"{data_dir}/sf0.01").collect())


def once(rows):
    return Counter(dict.fromkeys(rows, 1))


def terms(doc):
    for label, m in zip(("condition", "intervention"), B.MODULES):
        items = at(doc, ("derivedSection", m, "meshes"))
        yield from ((label, text(e["id"])) for e in (items if isinstance(items, list) else []) if isinstance(e, dict) and e.get("id") is not None)


def test_terms(run, tables):
    studies = Counter(t for doc in tables.docs.values() for t in set(terms(doc)))
    assert run(jobs.term_study_counts) == once((*t, n) for t, n in studies.items())
    distinct = Counter(module for module, _ in studies)
    assert all(abs(n - distinct[m]) <= 0.02 * distinct[m] for m, n in run(jobs.approx_distinct_terms)) and len(distinct) == 2
    top = sorted((-n, t) for (m, t), n in studies.items() if m == "condition")[:10]
    assert run(jobs.approx_top_terms) == once((t, -n) for n, t in top)


def test_term_changes(run, tables):
    def keys(doc, m, a, name):
        items = at(doc, ("derivedSection", m, a))
        return {text(e[name]) for e in (items if isinstance(items, list) else []) if isinstance(e, dict) and e.get(name) is not None}

    want = []
    for k in tables.docs.keys() & tables.derived.keys():
        for m, a, name in PATHS:
            new, old = keys(tables.docs[k], m, a, name), keys(tables.derived[k], m, a, name)
            want += [(k, f"{m}.{a}", x, "ADDED") for x in new - old] + [(k, f"{m}.{a}", x, "REMOVED") for x in old - new]
    assert run(jobs.term_changes) == once(want) and want


def test_module_changes(run, tables):
    def units(doc):
        core = B.core(doc)
        protocol = core.pop("protocolSection", {})
        return {f"protocolSection.{k}": B.canon(v) for k, v in protocol.items()} | {k: B.canon(v) for k, v in core.items()}

    want = []
    for k in tables.docs.keys() & tables.core.keys():
        new, old = units(tables.docs[k]), units(tables.core[k])
        want += [(k, u, "ADDED" if u not in old else "REMOVED" if u not in new else "CHANGED") for u in new.keys() | old.keys() if new.get(u) != old.get(u)]
    assert run(jobs.module_changes) == once(want) and want


def test_changes_by_status_sponsor_and_bucket(run, tables):
    string = lambda doc, path: x if isinstance(x := at(doc or {}, path), str) else None
    moves = Counter((string(tables.core[k], STATUS), string(tables.docs[k], STATUS)) for k in tables.docs.keys() & tables.core.keys())
    assert run(jobs.status_transitions) == once((*m, n) for m, n in moves.items() if m[0] != m[1])

    def grouped(group):
        counts = defaultdict(lambda: [0, 0, 0])
        for k, op in tables.changes.items():
            counts[group(k, op)][("INSERT", "UPDATE", "DELETE").index(op)] += 1
        return once((g, *n) for g, n in counts.items())

    assert run(jobs.changes_per_sponsor) == grouped(lambda k, op: string(tables.core.get(k) if op == "DELETE" else tables.docs[k], SPONSOR))
    assert run(jobs.changes_per_bucket) == grouped(lambda k, _: k[:7] if k.startswith("NCT") and k[3:7].isdigit() else "other")


def test_array_order(run, tables):
    seen, moved, per_key = Counter(), Counter(), Counter()
    for key, path, items, ordered in tables.arrays():
        seen[path] += 1
        moved[path] += items != ordered
        per_key[key] += items != ordered
    assert run(jobs.array_order_audit) == once((p, n, moved[p]) for p, n in seen.items())
    stored = tables.derived
    quiet = [k for k, d in tables.docs.items() if k in stored and B.canon(B.derived(d)) == B.canon(stored[k]) != B.canon(B.derived(d, sort=False))]
    assert run(jobs.noise_suppressed_keys) == once((k, per_key[k]) for k in quiet) and quiet


def test_documents_and_their_members(run, tables):
    def paths(value, depth, prefix=""):
        for name, member in value.items() if isinstance(value, dict) and depth else ():
            yield prefix + name
            yield from paths(member, depth - 1, f"{prefix}{name}.")

    counts = Counter(p for d in tables.docs.values() for p in set(paths(d, 3)))
    assert run(jobs.json_path_inventory) == once(counts.items())
    assert run(jobs.zip_json_scan) == Counter((m["member_path"], m["content"]) for m in tables.members)
    assert run(jobs.version_metadata) == once((B.canon(B.envelope(d)),) for d in tables.docs.values())

    def unstamped(doc):
        section = dict(doc.get("derivedSection") or {})
        section["miscInfoModule"] = {k: v for k, v in (section.get("miscInfoModule") or {}).items() if k != "versionHolder"}
        return B.canon(section)

    assert run(jobs.drop_volatile) == once((k, unstamped(d)) for k, d in tables.docs.items())


def test_sizes_and_change_rate(run, tables):
    sizes = sorted(len(m["content"].encode()) for m in tables.members)
    for probability, size in run(jobs.approx_size_quantiles):
        assert min(abs(i + 1 - math.ceil(probability * len(sizes))) for i, s in enumerate(sizes) if s == size) <= 0.01 * len(sizes)
    ((share, n),) = run(jobs.approx_change_rate)
    assert n == len(tables.docs) and share == pytest.approx(sum(op != "DELETE" for op in tables.changes.values()) / n)


def test_sites_and_runs(run, tables):
    sites = Counter(r[0] for f in tables.sites for r in list(csv.reader(io.StringIO(f["content"], newline="")))[1:] if r and r[0])
    held = lambda k: len(x) if isinstance(x := at(tables.core[k], ("protocolSection", "contactsLocationsModule", "locations")), list) else 0
    assert run(jobs.sites_vs_locations) == once((k, n, held(k) if k in tables.core else None) for k, n in sites.items())
    runs = defaultdict(set)
    for r in tables.run_log:
        runs[r["run_id"]].add((r["committed_at"], r["table_name"], tuple(sorted(r["properties"].items()))))
    stamp = lambda rows: min((v for _, _, p in rows for k, v in p if k == "registry.version-holder"), default=None)
    assert run(jobs.run_history) == once((i, min(r[0] for r in rows), stamp(rows), tuple(sorted({r[1] for r in rows})), len(rows)) for i, rows in runs.items())


def test_stored_tables_rewritten(spark, data_dir, run):
    want = Counter()
    for name, column in (("core_records", "core_study_record"), ("derived_records", "derived_section_norm_json")):
        want.update((name, r.nct_id, r[column]) for r in spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet").collect())
    assert run(jobs.key_order) == want
    assert run(jobs.canonicalize_state) == Counter({(t, k, B.canon(json.loads(x))): n for (t, k, x), n in want.items()})
    # Files cover ranges of keys that do not overlap, in order.
    ranges = defaultdict(list)
    for f in jobs.key_order(spark, f"{data_dir}/sf0.01").inputFiles():
        path = unquote(urlparse(f).path)
        keys = pq.read_table(path, columns=["nct_id"]).column(0).to_pylist()
        assert keys and keys == sorted(keys)
        ranges[path.rsplit("/", 2)[1]].append((keys[0], keys[-1]))
    for ends in map(sorted, ranges.values()):
        assert all(a[1] <= b[0] for a, b in zip(ends, ends[1:]))
    assert sorted(ranges) == ["core_records", "derived_records"]
