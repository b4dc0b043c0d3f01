"""Exact copies, near copies, shared passages and repeated lines, on made-up rows."""

import hashlib
import re
from collections import Counter

import numpy as np

from docsync.llm.components import connected_components
from docsync.llm.exact_duplicates import DigestIndex, drop_duplicates, find_duplicates
from docsync.llm.near_duplicates import keep_one_of_each, link_near_duplicates
from docsync.llm.repeated_lines import drop_repeated_lines


def test_exact_duplicates_keep_the_largest_id(table, spark, workdir):
    docs = table([(1, "a"), (2, "a"), (3, None), (4, ""), (5, "A"), (2, "a"), (None, "b")])
    rows = find_duplicates(docs, DigestIndex(spark, f"{workdir}/index")).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows) == Counter(
        [(1, 2, 3, False), (2, 2, 3, True), (2, 2, 3, True), (3, 4, 2, False), (4, 4, 2, True), (5, 5, 1, True), (None, None, 1, True)]
    )
    assert {r.text_sha256 for r in rows if r.doc_id == 4} == {hashlib.sha256(b"").hexdigest()}


def test_a_later_batch_is_held_against_the_index(table, spark, workdir):
    index = DigestIndex(spark, f"{workdir}/index", buckets=3)
    first = table([(1, "a"), (2, "b")])
    assert drop_duplicates(first, index).count() == 2
    later = drop_duplicates(table([(7, "a"), (8, "c"), (9, "c"), (9, "c")]), DigestIndex(spark, f"{workdir}/index", buckets=3))
    assert [(r.doc_id, r.source) for r in later.collect()] == [(9, "x")]
    assert drop_duplicates(first, index).count() == 2  # the same batch again
    assert index.read().count() == 3
    assert find_duplicates(first.limit(0), index).count() == 0


def brute_components(rows, size, percent):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j : j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()
    part = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((part[i], part[j]))
                part = {k: low if v == high else v for k, v in part.items()}
    return {i: (len(sets[i]), part[i]) for i in sets}


def test_near_duplicates_agree_with_all_pairs(table, prose):
    rows = [(0, None), (1, ""), (2, " \n"), (3, "one"), (4, "ONE"), (5, "one two"), (6, "É x y"), (7, "é x y")]
    for n in (6, 12, 40, 150, 700):
        words = prose(n, n).split()
        for k in range(12):  # copies with more and more changes
            changed = [f"new{k}" if j % (97 - 7 * k) == k else w for j, w in enumerate(words)]
            rows.append((len(rows), "  ".join(changed)))
    for size, percent in ((3, 90), (5, 80)):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_near_duplicates(table(rows), size, percent).collect()}
        assert got == brute_components(rows, size, percent)


def test_families_of_near_copies_that_share_most_of_a_text(table, prose):
    rows = []
    for family in range(4):  # too different from each other to link, but alike in many cells
        words = (prose(1, 300) + " " + prose(family + 2, 80)).split()
        for copy in range(20):
            rows.append((len(rows), " ".join([*words[:-1], f"copy{copy}"])))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_near_duplicates(table(rows)).collect()}
    assert got == brute_components(rows, 5, 80)
    assert len({component for _, component in got.values()}) == 4


def test_near_duplicates_with_odd_rows(table, prose):
    text = prose(1, 60)
    docs = table([(5, text), (5, text), (None, text), (3, text + " end"), (9, None)])
    got = Counter((r.doc_id, r.component_id) for r in link_near_duplicates(docs).collect())
    assert got == Counter({(5, 3): 2, (None, 3): 1, (3, 3): 1, (9, 9): 1})
    assert sorted(r.doc_id or 0 for r in keep_one_of_each(docs).collect()) == [0, 3, 9]
    assert link_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40, 60)] + [(100, i) for i in range(1, 9)] + [(7, 7), (200, 201), (201, 200)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {i: 40 for i in range(40, 61)} | {i: 1 for i in [*range(1, 9), 100]} | {200: 200, 201: 200}


def test_later_runs_of_lines_go_and_the_first_stays(table):
    docs = table([(1, "a\nb\nc\nd"), (2, "x\nb\nc\nd\ny"), (3, "b\nc"), (4, None), (5, ""), (6, "z\nz\nz\nz\nz")])
    got = {r.doc_id: (r.text, [tuple(x) for x in r.removed]) for r in drop_repeated_lines(docs).collect()}
    assert got == {1: ("a\nb\nc\nd", []), 2: ("x\ny", [(1, 3)]), 3: ("b\nc", []), 4: (None, []), 5: ("", []), 6: ("z\nz\nz", [(3, 4)])}
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_long_lines_go_even_if_few_repeat_together(table, prose):
    long, half, other = prose("long", 60), prose("half", 30), prose("other", 30)
    docs = table([(1, f"a\n{long}\nb"), (2, f"Menu\n{long}\nc"), (3, long), (4, f"{half}\n{other}\nd"), (5, f"Menu\ne\n{half}\n{other}"), (6, f"{half}\nf"), (7, "Menu\ng"), (8, "Menu\ng"), (9, "")])
    got = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert got == {1: f"a\n{long}\nb", 2: "Menu\nc", 3: "", 4: f"{half}\n{other}\nd", 5: "Menu\ne", 6: f"{half}\nf", 7: "Menu\ng", 8: "", 9: ""}
