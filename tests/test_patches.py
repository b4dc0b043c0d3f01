"""Smallest merge patches and CSV parsing against plain-Python versions, on made-up values."""

import csv
import io
import json
import os

from hypothesis import given, settings
from hypothesis import strategies as st

from docsync.operators.patches import NoPatch, patch_feed, smallest_patch
from tests.bruteforce import merge_patch

LEAF = st.none() | st.booleans() | st.integers(0, 2) | st.sampled_from(["", "a"]) | st.lists(st.integers(0, 1), max_size=2)
VALUE = st.recursive(LEAF, lambda x: st.dictionaries(st.sampled_from("abc"), x, max_size=3), max_leaves=8)
OBJECT = st.dictionaries(st.sampled_from("abc"), VALUE, max_size=3)


def without_one_member(patch):
    for name, value in patch.items():
        yield {k: v for k, v in patch.items() if k != name}
        if isinstance(value, dict):
            yield from (patch | {name: less} for less in without_one_member(value))


@settings(max_examples=500, deadline=None)
@given(OBJECT, OBJECT)
def test_a_patch_leads_to_the_new_value_and_spares_nothing(old, new):
    same = lambda a, b: json.dumps(a, sort_keys=True) == json.dumps(b, sort_keys=True)
    try:
        patch = smallest_patch(old, new)
    except NoPatch:
        assert "null" in json.dumps(new)
        return
    assert same(merge_patch(old, patch), new)
    assert not any(same(merge_patch(old, less), new) for less in without_one_member(patch))


def test_a_mirror_follows_the_feed(spark):
    schema = "nct_id string, doc string"
    old = {"K1": {"a": 1, "b": {"c": 2, "d": 3}}, "K2": {"a": 1}, "K3": {"a": 1}, "K4": {"a": 1}}
    new = {"K1": {"a": 1, "b": {"c": 2}}, "K2": {"a": None}, "K5": {"z": 1}}
    upserts = spark.createDataFrame([(k, json.dumps(v), ["doc"]) for k, v in new.items()], f"{schema}, columns_to_update array<string>")
    deletions = spark.createDataFrame([("K3",), ("K9",)], "nct_id string")
    stored = spark.createDataFrame([(k, json.dumps(v)) for k, v in old.items()], schema)
    got = {r.nct_id: (r.operation, r.value and json.loads(r.value)) for r in patch_feed(upserts, deletions, {"doc": stored}).collect()}
    assert got == {"K1": ("PATCH", {"b": {"d": None}}), "K2": ("REPLACE", {"a": None}), "K5": ("INSERT", {"z": 1}), "K3": ("DELETE", None)}
