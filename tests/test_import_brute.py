"""Import parsing and validation over whole sf0.01 tables agree with a plain-Python restatement."""

import json

import pytest

from sparklocale.plans import imports

from . import brute
from .compare import diff


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def _parse(body):
    try:
        return json.loads(body)
    except ValueError:
        return None


def _text(v):
    if isinstance(v, str):
        return v
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return None


def _data_object(v):
    if isinstance(v, dict):
        return v
    if isinstance(v, str):
        inner = _parse(v)
        return inner if isinstance(inner, dict) else None
    return None


def brute_items(data_dir):
    out = []
    for r in brute.rows(data_dir, "import_items"):
        j = _parse(r["body"])
        obj = isinstance(j, dict)
        g = j.get if obj else (lambda k, d=None: None)
        src = g("sourceLocale")
        out.append({
            "batch_id": r["batch_id"], "item_index": r["item_index"], "is_object": obj,
            "resource_type": g("type") if isinstance(g("type"), str) else None,
            "resource_id": _text(g("id")),
            "source_locale": src if isinstance(src, str) else ("en" if obj and src is None else None),
            "target_locale": g("targetLocale") if isinstance(g("targetLocale"), str) else None,
            "n_data_keys": len(g("data")) if isinstance(g("data"), dict) else None,
            "data": _data_object(g("data")) if obj else None,
        })
    return out


def brute_codes(data_dir):
    leaves = brute.spec_leaves(data_dir)
    exists = {(t, i, loc) for t, i, loc, _, _ in brute.documents(data_dir)}
    codes = {}
    for it in brute_items(data_dir):
        t = it["resource_type"]
        singleton = bool(t) and t.startswith("global:")
        doc = t[len("global:"):] if singleton else it["resource_id"]
        if not it["is_object"]:
            code = "not_an_object"
        elif not t:
            code = "missing_type"
        elif not it["target_locale"]:
            code = "missing_target_locale"
        elif it["data"] is None:
            code = "missing_data"
        elif t not in leaves:
            code = "unknown_type"
        elif not singleton and not it["resource_id"]:
            code = "missing_id"
        elif (t, doc, it["source_locale"]) not in exists:
            code = "document_not_found"
        elif not any(k in leaves[t] for k in it["data"]):
            code = "no_known_fields"
        else:
            code = None
        codes[(it["batch_id"], it["item_index"])] = code
    return codes


def test_read_import_items(spark, data_dir):
    cols = ["batch_id", "item_index", "is_object", "resource_type", "resource_id", "source_locale", "target_locale", "n_data_keys"]
    got = [tuple(r[c] for c in cols) for r in imports.read_import_items(spark, data_dir).collect()]
    want = [tuple(it[c] for c in cols) for it in brute_items(data_dir)]
    missing, extra = diff(sorted(want, key=repr), sorted(got, key=repr))
    assert not missing and not extra, (missing, extra)


def test_validate_import_items(spark, data_dir):
    got = {(r["batch_id"], r["item_index"]): r["error_code"] for r in imports.validate_import_items(spark, data_dir).collect()}
    want = brute_codes(data_dir)
    bad = {k: (want.get(k), got.get(k)) for k in set(want) | set(got) if want.get(k) != got.get(k)}
    assert not bad, list(bad.items())[:5]


def test_accepted_fields_and_sent_atoms(spark, data_dir):
    leaves = brute.spec_leaves(data_dir)
    codes = brute_codes(data_dir)
    located = {k for k, c in codes.items() if c in (None, "document_not_found", "no_known_fields")}
    want_acc, want_atoms = [], []
    for it in brute_items(data_dir):
        key = (it["batch_id"], it["item_index"])
        if key not in located:
            continue
        for f, v in it["data"].items():
            ok = f in leaves.get(it["resource_type"], {})
            want_acc.append((*key, f, ok))
            if not ok or codes[key] is not None:
                continue
            top = leaves[it["resource_type"]][f][0]
            if top[0] == "" and top[1] == "scalar":
                want_atoms.append((*key, f, "", _text(v) if v is not None else None))
            else:
                m = _data_object(v)
                for p, s in (m or {}).items():
                    if isinstance(s, str):
                        want_atoms.append((*key, f, p, s))
    got_acc = [tuple(r) for r in imports.accepted_fields(spark, data_dir).collect()]
    missing, extra = diff(sorted(want_acc, key=repr), sorted(got_acc, key=repr))
    assert not missing and not extra, (missing, extra)
    got_atoms = [tuple(r) for r in imports.import_pointer_atoms(spark, data_dir).collect()]
    missing, extra = diff(sorted(want_atoms, key=repr), sorted(got_atoms, key=repr))
    assert not missing and not extra, (missing, extra)
