"""Trees and deep leaves inside arrays, JSON fields sent whole, and fields with user functions."""

import json

import pytest
from pyspark.sql import functions as F

from sparklocale.operators import imports as im
from sparklocale.operators.export import field_rows
from sparklocale.operators.extract import atom_column, with_field_atoms
from sparklocale.operators.nested import written_leaves
from sparklocale.sources.documents import Layout
from sparklocale.spec import FieldHook, Spec, SpecError

LAYOUT = Layout("unused")
PAGE = """resource_id string, locale string, updated_at timestamp, sections array<struct<
    id: int, block_type: string, card: struct<links: array<struct<label: string, url: string>>>, body: string>>"""


def declared(name, kind, *leaves, **rules):
    row = {"resource_type": "pages", "exposed": True, "field_name": name, "field_kind": kind, "position": 0, "localized": True}
    row |= {"required": False, "is_unique": False, "content_type": None, "behavior": None, "as_label": False, "label": None} | rules
    return [row | {"leaf_path": path, "leaf_kind": leaf} for path, leaf in leaves]


SECTIONS = Spec.from_rows(declared("sections", "array", ("/*/card/links/*/label", "scalar"), ("/*[rich]/body", "json")))["pages"]


def tree(*texts):
    return json.dumps({"root": {"children": [{"type": "text", "text": t} for t in texts]}})


def section(number, body, *labels, kind="rich"):
    return (number, kind, ([(label, f"/{number}") for label in labels],), body)


def atoms(df, column="sections"):
    found = with_field_atoms(df, SECTIONS, LAYOUT).select("resource_id", F.inline(atom_column(column))).collect()
    return {(r["resource_id"], r["pointer"]): r["value"] for r in found}


def test_atoms_of_every_depth(spark):
    rows = [
        ("a", "en", None, [section(0, tree("x", ""), "one", "", None, "two"), None, section(2, tree("hidden"), kind="plain"), section(3, "not json"), (4, None, None, None)]),
        ("b", "en", None, None),
        ("c", "en", None, []),
    ]
    assert atoms(spark.createDataFrame(rows, PAGE)) == {
        ("a", "/0/card/links/0/label"): "one",
        ("a", "/0/card/links/3/label"): "two",
        ("a", "/0/body/root/children/0/text"): "x",
        ("a", "/0/body/root/children/1/text"): "",
    }


def test_trees_below_two_arrays(spark):
    spec = Spec.from_rows(declared("rows", "array", ("/*/cells/*/body", "json")))["pages"]
    schema = "resource_id string, locale string, updated_at timestamp, rows array<struct<cells: array<struct<n: int, body: string>>>>"
    cells = lambda *bodies: ([(n, b) for n, b in enumerate(bodies)],)
    docs = spark.createDataFrame([("a", "en", None, [cells(), cells(tree("x"), tree("y"))]), ("a", "fr", None, [(None,), cells(None, tree("Y"))])], schema)
    out = im.refreshed(docs, spec, LAYOUT, "en", "fr").select(F.col("n_rows").alias("rows"))
    assert out.first()["rows"][0]["cells"] == []
    found = with_field_atoms(out, spec, LAYOUT).select(F.inline(atom_column("rows"))).collect()
    assert [tuple(r) for r in found] == [("/1/cells/0/body/root/children/0/text", "x"), ("/1/cells/1/body/root/children/0/text", "Y")]


def test_sending_a_page_its_own_texts_changes_nothing(spark):
    sections = [section(0, tree("x", "y"), "one", "two"), None, section(2, None), section(3, "not json", None, "three"), (4, None, None, None)]
    rows = [("a", locale, None, sections) for locale in ("en", "fr")] + [("b", "en", None, []), ("c", "en", None, None)]
    out = {r["doc_id"]: r for r in im.refreshed(spark.createDataFrame(rows, PAGE), SECTIONS, LAYOUT, "en", "fr").collect()}
    assert set(out) == {"a", "b", "c"}
    for r in out.values():
        before, after = r["s_sections"], r["n_sections"]
        parsed = lambda s: s and [x and x.asDict(True) | {"body": json.loads(x["body"]) if x["body"] and x["body"][0] == "{" else x["body"]} for x in s]
        assert parsed(before) == parsed(after)


def test_translations_reach_the_current_structure(spark):
    source = [section(0, tree("x", "y"), "one", None), section(1, None, "two"), section(2, "not json", "three")]
    target = [section(9, tree("X", "Y", "gone"), "ONE", "NEW"), section(9, tree("built")), section(9, tree("lost"), "")]
    docs = spark.createDataFrame([("a", "en", None, source), ("a", "fr", None, target)], PAGE)
    new = im.refreshed(docs, SECTIONS, LAYOUT, "en", "fr").first()["n_sections"]
    assert [x["id"] for x in new] == [0, 1, 2]
    assert [[(y["label"], y["url"]) for y in x["card"]["links"]] for x in new] == [[("ONE", "/0"), ("NEW", "/0")], [("two", "/1")], [("three", "/2")]]
    assert json.loads(new[0]["body"]) == json.loads(tree("X", "Y"))
    assert json.loads(new[1]["body"]) == {"root": {"children": [{"text": "built"}]}}
    assert new[2]["body"] == "not json"


def test_a_sender_cannot_choose_the_size_of_an_array():
    shapes = im.leaf_shapes(SECTIONS.field("sections"))
    sent = {"/1/card/links/0/label": "b", "/999999999999/card/links/0/label": "far", "/01/body/text": "no index", "/x": "no leaf"}
    assert written_leaves({}, sent, shapes, 10) == [None, {"card": {"links": [{"label": "b"}]}}]
    assert written_leaves({}, {}, shapes, 10) is None


def test_user_functions_take_part_in_export_and_import(spark):
    spec = Spec.from_rows(declared("guide", "json", ("", "json")) + declared("specs", "json", ("", "json")))
    hook = FieldHook(extract=lambda c: c["raw"], apply=lambda c, text: c.withField("raw", F.upper(text)))
    rtype = spec.with_hooks({("pages", "guide"): hook})["pages"]
    rows = [
        ("a", "en", None, ("hello", 1), '{"k": [1, "v"]}'),
        ("a", "fr", None, ("salut", 2), '"plain"'),
        ("b", "en", None, ("", 1), "null"),
        ("c", "en", None, None, '""'),
        ("d", "en", None, ("x", 1), "{broken"),
        ("d", "fr", None, (None, 2), "{cassé"),
    ]
    docs = spark.createDataFrame(rows, "resource_id string, locale string, updated_at timestamp, guide struct<raw: string, n: int>, specs string")
    sent = field_rows(with_field_atoms(docs.where("locale = 'en'"), rtype, LAYOUT), rtype, ["resource_id"]).collect()
    assert {(r["resource_id"], r["field"]): r["value"] for r in sent} == {
        ("a", "guide"): "hello",
        ("a", "specs"): json.dumps({"": '{"k":[1,"v"]}'}, separators=(",", ":")),
        ("d", "guide"): "x",
        ("d", "specs"): '{"":"{broken"}',
    }
    new = {r["doc_id"]: (r["n_guide"], r["n_specs"]) for r in im.refreshed(docs, rtype, LAYOUT, "en", "fr").collect()}
    assert new == {"a": (("SALUT", 1), '"plain"'), "b": (None, None), "c": (None, None), "d": (None, '"{cassé"')}


def test_extract_needs_apply(spark):
    with pytest.raises(SpecError):
        FieldHook(extract=lambda c: c)
    with pytest.raises(SpecError):
        Spec.from_rows(declared("guide", "json", ("", "json"))).with_hooks({("pages", "other"): FieldHook(apply=lambda c, text: text)})
