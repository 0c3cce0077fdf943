"""Import outputs agree with each other and with a plain restatement of cloning, at sf0.01."""

from collections import Counter

import pytest

from sparklocale.functions import trees
from sparklocale.plans import imports

from . import brute


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def report(spark, data_dir):
    return {(r["batch_id"], r["item_index"]): r for r in imports.import_report(spark, data_dir).collect()}


def test_batch_summary_counts_the_report(spark, data_dir, report):
    want = Counter((k[0], r["error_code"]) for k, r in report.items())
    got = {(r["batch_id"], r["error_code"]): r["n_items"] for r in imports.import_batch_summary(spark, data_dir).collect()}
    assert got == dict(want)


def test_violations_fail_exactly_the_items_they_name(spark, data_dir, report):
    violating = {(r["batch_id"], r["item_index"]) for r in imports.constraint_violations(spark, data_dir).collect()}
    failed = {k for k, r in report.items() if r["error_code"] == "constraint_failed"}
    collided = {k for k, r in report.items() if r["error_code"] == "all_fields_collided"}
    assert failed == violating - collided
    assert all(report[k]["error_code"] in ("constraint_failed", "all_fields_collided") for k in violating)


def test_last_writer_is_a_successful_item_and_writers_add_up(spark, data_dir, report):
    rows = imports.last_write_per_field(spark, data_dir).collect()
    assert rows
    for r in rows:
        assert report[(r["batch_id"], r["item_index"])]["status"] == "success"
        assert r["n_writers"] >= 1
    diffs = {(r["batch_id"], r["item_index"], r["field"]) for r in imports.translation_diffs(spark, data_dir).collect()}
    assert all(report[(b, i)]["status"] == "success" for b, i, _ in diffs)


def test_clone_containers_match_collapsed_source_atoms(spark, data_dir):
    leaves = brute.spec_leaves(data_dir)
    want = set()
    for (t, i, loc), r in brute.latest(data_dir).items():
        if t != "posts" or loc != "en":
            continue
        copy = dict(r)
        ok, tree = trees.parse(r["content"])
        copy["content"] = trees.dumps(trees.deflate(tree)[0]) if ok else None
        for f, found in brute.atoms_of(t, copy, leaves).items():
            if f in ("content", "seo", "layout"):
                want |= {(int(i), f, p, v) for p, v in found}
    got = {tuple(r) for r in imports.clone_containers(spark, data_dir).collect()}
    assert got == want
