"""The per-tree helpers: walk by key patterns, overlay, sparse build and deflation."""

import json

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from sparklocale.functions import trees

from . import brute

DEFAULT = ("text", "url", "alt")


def test_walk_escapes_keys_and_keeps_empty_strings():
    tree = {"root": {"children": [{"text": ""}, {"a/b": {"text": "x"}}, {"~": {"url": "u"}}, {"": {"alt": "e"}}]}}
    got = trees.walk(tree, DEFAULT)
    assert got == [
        ("/root/children/0/text", ""),
        ("/root/children/1/a~1b/text", "x"),
        ("/root/children/2/~0/url", "u"),
        ("/root/children/3//alt", "e"),
    ]


def test_walk_skips_numbers_and_walks_into_arrays_of_strings():
    tree = {"text": ["a", 3, True, None, {"text": "b"}], "url": 7}
    assert trees.walk(tree, DEFAULT) == [("/text/0", "a"), ("/text/4/text", "b")]


def test_walk_text_rejects_invalid_and_accepts_deep_trees():
    assert trees.walk_text('{"text": "a"', DEFAULT) is None
    assert trees.walk_text("NaN", DEFAULT) is None
    deep = {"text": "bottom"}
    for _ in range(60):
        deep = {"children": [deep]}
    out = trees.walk_text(json.dumps(deep), DEFAULT)
    assert out == [{"pointer": "/children/0" * 60 + "/text", "value": "bottom"}]


def test_patterns_anchor_wildcards_and_bare_keys():
    tree = {"options": [{"label": "L1", "x": {"label": "deep"}}], "notes": "N", "meta": {"notes": "M"}}
    got = dict(trees.walk(tree, ("options.label", "notes")))
    assert got == {"/options/0/label": "L1", "/notes": "N", "/meta/notes": "M"}
    assert dict(trees.walk(tree, ("options.*.label",))) == {"/options/0/x/label": "deep"}
    assert dict(trees.walk(tree, ("**.label",))) == {"/options/0/label": "L1", "/options/0/x/label": "deep"}
    assert trees.walk("bare string", ("notes",)) == []


keys = st.sampled_from(["a", "b", "text", "x/y", "~", ""])


@settings(max_examples=300, deadline=None)
@given(path=st.lists(keys, max_size=5), pattern=st.lists(st.sampled_from(["a", "b", "text", "*", "**", "x/y", "~"]), min_size=1, max_size=4))
def test_pattern_regex_agrees_with_recursive_glob(path, pattern):
    import re

    p = ".".join(pattern)
    rx = re.compile(trees.pattern_regex((p,)))
    key_path = "".join("/" + trees.escape_segment(k) for k in path)
    got = bool(path) and rx.match(key_path) is not None
    assert got == brute.matches((p,), path)


def test_overlay_writes_existing_positions_and_skips_stale_ones():
    tree = {"root": {"children": [{"text": "a"}, {"text": "b", "n": 1}]}}
    new, skipped = trees.overlay(tree, {"/root/children/1/text": "B", "/root/children/5/text": "gone", "/root/missing": "m", "": "root"})
    assert new == {"root": {"children": [{"text": "a"}, {"text": "B", "n": 1}]}}
    assert sorted(skipped) == ["", "/root/children/5/text", "/root/missing"]
    assert tree["root"]["children"][1]["text"] == "b"


def test_build_sparse_makes_arrays_for_numeric_segments():
    assert trees.build_sparse({"/root/children/1/text": "x", "/root/title": "t"}) == {
        "root": {"children": [None, {"text": "x"}], "title": "t"}
    }


def test_deflate_collapses_embedded_documents_but_not_nodes():
    upload = {"id": 5, "filename": "a.png", "alt": "picture"}
    tree = {
        "root": {
            "type": "root",
            "children": [
                {"type": "upload", "relationTo": "media", "value": upload},
                {"type": "link", "fields": {"doc": {"relationTo": "posts", "value": [{"id": "9", "updatedAt": "t"}, 3]}}},
                {"type": "block", "fields": {"id": "blk", "blockType": "cta", "image": {"id": 2, "mimeType": "image/png"}}},
                {"id": 1, "createdAt": "t", "children": []},
            ],
        }
    }
    new, refs = trees.deflate(tree)
    kids = new["root"]["children"]
    assert kids[0]["value"] == 5
    assert kids[1]["fields"]["doc"]["value"] == ["9", 3]
    assert kids[2]["fields"] == {"id": "blk", "blockType": "cta", "image": 2}
    assert kids[3] == {"id": 1, "createdAt": "t", "children": []}
    assert sorted(p for p, _ in refs) == [
        "/root/children/0/value",
        "/root/children/1/fields/doc/value/0",
        "/root/children/2/fields/image",
    ]
    root_doc = {"id": 1, "filename": "f"}
    assert trees.deflate(root_doc)[0] == root_doc


def test_deflate_by_place():
    # Made-up trees, one for each place with a rule of its own.
    doc = {"id": 7, "filename": "f.png"}
    cases = [
        ([doc], [doc], []),
        ({"a": [doc, {"b": doc}]}, {"a": [7, {"b": 7}]}, [("/a/0", 7), ("/a/1/b", 7)]),
        ({"type": "block", "fields": {"id": doc}, "children": [doc], "other": doc}, None, []),
        ({"relationTo": "x", "value": {**doc, "type": "t"}, "more": doc}, {"relationTo": "x", "value": 7, "more": 7}, [("/more", 7), ("/value", 7)]),
        ({"relationTo": "x", "value": [doc, {"deep": doc}]}, {"relationTo": "x", "value": [7, {"deep": doc}]}, [("/value/0", 7)]),
        ({"a": {"id": True, "filename": "f"}}, None, []),
    ]
    for tree, expected, refs in cases:
        assert trees.deflate(tree) == (tree if expected is None else expected, trees.deflate(tree)[1])
        assert sorted(trees.deflate(tree)[1]) == refs


def test_deep_trees_and_long_numbers():
    deep = {"id": 1, "filename": "f"}
    for _ in range(50_000):
        deep = {"x": [deep]}
    new, refs = trees.deflate(deep)
    assert [i for _, i in refs] == [1]
    pointer = refs[0][0]
    new, skipped = trees.overlay(new, {pointer: "text"})
    assert skipped == [] and trees.walk(new, ("x",)) == [(pointer, "text")]
    while isinstance(deep, dict) and "x" in deep:  # taken apart by hand: freeing it whole would recurse
        deep = deep["x"].pop()
    assert trees.parse("9" * 5_000) == (True, 10**5_000 - 1)


def test_build_sparse_makes_arrays_of_any_size():
    children = trees.build_sparse({"/root/children/150/text": "x"})["root"]["children"]
    assert children == [None] * 150 + [{"text": "x"}]
    assert trees.build_sparse({"/200000/heading": "x"}) == [None] * 200_000 + [{"heading": "x"}]
    far = f"/a/{10**12}/text"
    assert trees.sparse_tree({"/a/1/text": "x", far: "y"}) == ({"a": [None, {"text": "x"}]}, [far])
    assert trees.sparse_tree({far: "y"}) == (None, [far])
    assert trees.build_sparse({"": "whole"}) == "whole"
    assert trees.build_sparse({}) is None


def test_json_number_text_matches_javascript_printing(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(900.0,), (1.5,), (10000000.0,), (None,)], "v double")
    got = [r[0] for r in df.select(trees.js_number_text(F.col("v"))).collect()]
    assert got == ["900", "1.5", "10000000", None]


def test_results_of_many_texts_leave_in_portions():
    texts = pd.Series([json.dumps({"text": "x" * 3000, "n": i}) for i in range(2000)] + [None, "{"])
    for udf, whole in ((trees.tree_atoms_udf(DEFAULT), lambda t: trees.walk_text(t, DEFAULT)), (trees.overlay_json, None)):
        batches = [texts] if whole else [(texts, pd.Series([{}] * len(texts)))]
        parts = list(udf.func(iter(batches)))
        assert len(parts) > 4 and max(map(len, parts)) < 500
        assert sum(map(len, parts)) == len(texts)
        if whole:
            assert [x for part in parts for x in part] == [whole(t) for t in texts]


def test_collapsed_trees_leave_in_portions():
    texts = pd.Series([json.dumps({"text": "x" * 3000, "file": {"id": i, "filename": "f"}}) for i in range(2000)] + [None])
    parts = list(trees.deflate_json.func(iter([texts])))
    assert len(parts) > 4 and max(map(len, parts)) < 500
    assert [json.loads(x)["file"] for part in parts for x in part["json"] if x] == list(range(2000))
    assert sum(map(len, parts)) == 2001
