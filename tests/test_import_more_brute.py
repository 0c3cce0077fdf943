"""Routing, document pairing and pointer maps against plain-Python restatements at sf0.01."""

import json
import re

import pytest

from sparklocale.plans import export, imports

from . import brute
from .compare import diff, normalize
from .test_import_brute import _data_object, brute_codes, brute_items


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def _cmp(got, want):
    got = sorted((tuple(normalize(v) for v in r) for r in got), key=repr)
    want = sorted((tuple(normalize(v) for v in r) for r in want), key=repr)
    missing, extra = diff(want, got)
    assert not missing and not extra, (missing, extra)


def _claims(leaf_path, kind, pointer):
    steps = [s for s in leaf_path.split("/")[1:]] if leaf_path else []
    segs = pointer.split("/")[1:] if pointer else []
    if kind == "json":
        if len(segs) < len(steps):
            return False
    elif len(segs) != len(steps):
        return False
    for st, sg in zip(steps, segs):
        if st == "*" or st.startswith("*["):
            if not re.fullmatch(r"[0-9]+", sg):
                return False
        elif st != sg:
            return False
    return True


def test_route_import_atoms(spark, data_dir):
    leaves = brute.spec_leaves(data_dir)
    codes = brute_codes(data_dir)
    want = []
    for it in brute_items(data_dir):
        key = (it["batch_id"], it["item_index"])
        if codes[key] is not None:
            continue
        t = it["resource_type"]
        for f, v in it["data"].items():
            if f not in leaves[t]:
                continue
            fl = leaves[t][f]
            if fl[0][0] == "" and fl[0][1] == "scalar":
                continue
            ordered = sorted(fl, key=lambda lf: -len([s for s in lf[0].split("/") if s]))
            for p, s in (_data_object(v) or {}).items():
                if isinstance(s, str):
                    leaf = next((lf[0] for lf in ordered if _claims(lf[0], lf[1], p)), None)
                    want.append((*key, f, p, leaf))
    _cmp([tuple(r) for r in imports.route_import_atoms(spark, data_dir).collect()], want)


def test_attach_import_documents(spark, data_dir):
    codes = brute_codes(data_dir)
    rows = {}
    for t, i, loc, at, _ in brute.documents(data_dir):
        k = (t, i, loc)
        rows[k] = max(rows.get(k, at), at)
    want = []
    for it in brute_items(data_dir):
        key = (it["batch_id"], it["item_index"])
        if codes[key] not in (None, "document_not_found", "no_known_fields"):
            continue
        t = it["resource_type"]
        doc = t[len("global:"):] if t.startswith("global:") else it["resource_id"]
        s = rows.get((t, doc, it["source_locale"]))
        g = rows.get((t, doc, it["target_locale"]))
        want.append((*key, s is not None, g is not None, s, g))
    _cmp([tuple(r) for r in imports.attach_import_documents(spark, data_dir).collect()], want)


def test_pointer_maps(spark, data_dir):
    leaves = brute.spec_leaves(data_dir)
    want = []
    for (t, i, loc), r in brute.latest(data_dir).items():
        if t != "posts":
            continue
        for f, found in brute.atoms_of(t, r, leaves).items():
            if found and f in ("content", "seo", "layout"):
                want.append((int(i), loc, f, json.dumps(dict(found), sort_keys=True), len(found)))
    got = [(r["post_id"], r["locale"], r["field"], json.dumps(json.loads(r["map_json"]), sort_keys=True), r["n_atoms"]) for r in export.pointer_maps(spark, data_dir).collect()]
    _cmp(got, want)
