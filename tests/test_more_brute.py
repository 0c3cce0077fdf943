"""More jobs against plain-Python restatements at sf0.01."""

import json
import re

import pytest

from sparklocale.plans import  export

from . import brute
from .compare import diff, normalize


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def _cmp(got, want):
    got = sorted((tuple(normalize(v) for v in r) for r in got), key=repr)
    want = sorted((tuple(normalize(v) for v in r) for r in want), key=repr)
    missing, extra = diff(want, got)
    assert not missing and not extra, (missing, extra)


def _valid(text):
    try:
        json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        return True
    except (ValueError, RecursionError):
        return False


def _value(t, f, found, specs):
    container = specs[(t, f)]["field_kind"] in ("group", "array", "blocks", "richText", "json")
    return json.dumps(dict(found), sort_keys=True) if container else found[0][1]


def test_whole_json_atoms(spark, data_dir):
    want = []
    for r in brute.rows(data_dir, "products"):
        v = r["specs"]
        if v is None:
            continue
        if _valid(v):
            parsed = json.loads(v)
            value = parsed if isinstance(parsed, str) else json.dumps(parsed, sort_keys=True)
        else:
            value = v
        want.append((r["product_id"], r["locale"], "", value))
    got = []
    for r in export.whole_json_atoms(spark, data_dir).collect():
        v = r["value"]
        if _valid(v) and not isinstance(json.loads(v), str):
            v = json.dumps(json.loads(v), sort_keys=True)
        got.append((r["product_id"], r["locale"], r["pointer"], v))
    _cmp(got, want)


def test_export_with_fallback(spark, data_dir):
    leaves = brute.spec_leaves(data_dir)
    specs = {(r["resource_type"], r["field_name"]): r for r in brute.rows(data_dir, "field_specs")}
    latest = brute.latest(data_dir)
    want = []
    docs = {(t, i) for (t, i, loc) in latest if not t.startswith("global:") and loc in ("fr", "en")}
    for t, i in docs:
        tr, en = latest.get((t, i, "fr")), latest.get((t, i, "en"))
        merged, from_en = {}, {}
        for f in leaves[t]:
            tv = tr.get(f) if tr else None
            ev = en.get(f) if en else None
            merged[f] = tv if tv is not None else ev
            from_en[f] = tv is None and ev is not None
        for f, found in brute.atoms_of(t, merged, leaves).items():
            if found:
                want.append((t, i, f, _value(t, f, found, specs), from_en[f]))
    got = []
    for r in export.export_with_fallback(spark, data_dir).collect():
        v = r["value"]
        if specs[(r["resource_type"], r["field"])]["field_kind"] in ("group", "array", "blocks", "richText", "json"):
            v = json.dumps(json.loads(v), sort_keys=True)
        got.append((r["resource_type"], r["resource_id"], r["field"], v, r["from_default"]))
    _cmp(got, want)


def _label(name):
    words = re.sub(r"([a-z])([A-Z])", r"\1 \2", re.sub(r"[_\-]+", " ", name)).split()
    return " ".join(w[0].upper() + w[1:] for w in words)


def test_catalog_fields(spark, data_dir):
    specs = brute.rows(data_dir, "field_specs")
    leaves = brute.spec_leaves(data_dir)
    containers = ("group", "array", "blocks", "richText", "json")
    want = []
    for t, fields in leaves.items():
        rows = {f: [r for r in specs if r["resource_type"] == t and r["field_name"] == f] for f in fields}
        declared = [f for f in fields if any(r["as_label"] for r in rows[f])]
        named = [f for f in sorted(fields, key=lambda f: rows[f][0]["position"]) if f in ("title", "name") and rows[f][0]["field_kind"] not in containers and rows[f][0]["leaf_path"] == ""]
        label_field = declared[0] if declared else (named[0] if named else None)
        for f, rs in rows.items():
            top = [r for r in rs if r["leaf_path"] == ""]
            kind = rs[0]["field_kind"]
            want.append((
                t, f, next((r["label"] for r in rs if r["label"]), None) or _label(f),
                next((r["content_type"] for r in rs if r["content_type"]), None) or ("JSON" if kind in containers else None),
                next((r["behavior"] for r in rs if r["behavior"]), None),
                top[0]["min_length"] if top else None, top[0]["max_length"] if top else None,
                f == label_field, any(r["required"] for r in rs), any(r["is_unique"] for r in rs),
            ))
    _cmp([tuple(r) for r in export.catalog_fields(spark, data_dir).collect()], want)
