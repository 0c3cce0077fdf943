"""Overlaying a document's own atoms onto its own value changes nothing."""

import json

import pytest
from pyspark.sql import functions as F

from sparklocale.functions import trees
from sparklocale.operators import imports as im
from sparklocale.operators.extract import atom_column, with_field_atoms
from sparklocale.sources.documents import Layout, documents, read_spec

from . import brute


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def test_tree_overlay_of_own_atoms_is_identity(data_dir):
    checked = 0
    for r in brute.rows(data_dir, "posts"):
        ok, tree = trees.parse(r["content"])
        if not ok:
            continue
        flat, refs = trees.deflate(tree)
        own = dict(trees.walk(tree, brute.DEFAULT_KEYS))
        new, skipped = trees.overlay(flat, own)
        assert new == flat
        # only positions inside collapsed references are gone
        assert all(any(p == ref or p.startswith(ref + "/") for ref, _ in refs) for p in skipped)
        checked += 1
    assert checked > 0


def test_typed_overlay_of_own_atoms_is_identity(spark, data_dir):
    layout = Layout(data_dir)
    spec = read_spec(spark, layout)
    rtype = spec["posts"]
    for name in ("layout", "seo"):
        fld = rtype.field(name)
        docs = documents(spark, layout, rtype, fields=[name])
        docs = with_field_atoms(docs, rtype, layout, [fld])
        entries = F.map_from_entries(F.transform(F.col(atom_column(name)), lambda a: F.struct(a["pointer"], a["value"])))
        dtype = docs.schema[name].dataType
        rebuilt = im.overlay_typed(fld, F.col(name), dtype, entries)
        # a null container with nothing sent stays null; every other value comes back as it was
        diff = docs.where(~rebuilt.eqNullSafe(F.col(name)))
        assert diff.count() == 0, diff.select("resource_id", "locale").limit(3).collect()
