"""Extraction and export over whole sf0.01 tables agree with a plain-Python restatement."""

import json

import pytest

from sparklocale.plans import export

from . import brute
from .compare import diff, normalize


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def test_extract_atoms_matches_brute_force(spark, data_dir):
    got = sorted(tuple(r) for r in export.extract_atoms(spark, data_dir).collect())
    want = sorted(brute.extract_atoms(data_dir))
    missing, extra = diff(want, got)
    assert not missing and not extra, (missing, extra)


def test_full_export_matches_brute_force(spark, data_dir):
    df = export.full_export(spark, data_dir)
    got = []
    for r in df.collect():
        value = r["value"]
        if r["content_type"] is not None and value.startswith("{"):
            value = json.dumps(json.loads(value), sort_keys=True)
        got.append((r["resource_type"], r["resource_id"], r["field"], value, r["label"], r["content_type"]))
    want = brute.full_export(data_dir)
    # scalar values that happen to start with "{" are compared parsed on both sides
    want = [(t, i, f, json.dumps(json.loads(v), sort_keys=True) if c is not None and v.startswith("{") else v, lab, c) for t, i, f, v, lab, c in want]
    missing, extra = diff(sorted(want, key=repr), sorted(got, key=repr))
    assert not missing and not extra, (missing, extra)


def test_all_pages_cover_the_export_once_in_order(spark, data_dir):
    limit = 7
    pages = export.export_all_pages(spark, data_dir, limit=limit).orderBy("page", "position").collect()
    exported = {(t, i) for t, i, *_ in brute.full_export(data_dir)}
    order = {t: n for n, t in enumerate(["posts", "categories", "products", "global:site-settings", "global:footer-links"])}
    expected = sorted(exported, key=lambda k: (order[k[0]], int(k[1]) if k[1].isdigit() else k[1]))
    assert [(r["resource_type"], r["resource_id"]) for r in pages] == expected
    assert [(r["page"], r["position"]) for r in pages] == [(n // limit, n % limit) for n in range(len(expected))]
