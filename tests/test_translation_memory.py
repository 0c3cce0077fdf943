"""Suggestions for untranslated documents, against a plain-Python memory."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sparklocale.operators import imports as im
from sparklocale.plans import memory
from sparklocale.sources.documents import Layout, read_spec

from . import brute


def expected_rows(data_dir):
    atoms = {(t, i, loc, f, p): v for t, i, loc, f, p, v in brute.extract_atoms(data_dir)}
    known = defaultdict(Counter)
    for (t, i, loc, f, p), v in atoms.items():
        source = atoms.get((t, i, "en", f, p))
        if loc != "en" and v and source:
            known[loc, source][v] += 1
    leaves = brute.spec_leaves(data_dir)
    stored = {(t, i, loc) for t, i, loc, _, _ in brute.documents(data_dir) if t in leaves}
    for (t, i, loc, f, p), v in atoms.items():
        for target in ("fr", "es", "de", "ja") if loc == "en" else ():
            uses = known.get((target, v))
            if uses and (t, i, target) not in stored:
                best, n = min(uses.items(), key=lambda x: (-x[1], x[0].encode()))
                yield t, i, target, f, p, v, best, n, len(uses) - 1


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_suggestions_and_their_items(spark, data_root, size):
    data_dir = f"{data_root}/{size}"
    found = memory.pretranslate_missing(spark, data_dir).persist()
    expected = list(expected_rows(data_dir))
    assert expected and sorted(tuple(r) for r in found.collect()) == sorted(expected)

    layout = Layout(data_dir)
    spec = read_spec(spark, layout)
    items = im.read_items(memory.import_items(found, spec, batch_size=7))
    documents = items.select("resource_type", im.document_key(spec).alias("resource_id"), F.lit("en").alias("locale")).distinct()
    checked = im.validate(items, spec, documents)
    assert checked.where("error_code IS NOT NULL").count() == 0
    assert checked.select("batch_id", "item_index").distinct().count() == len({e[:3] for e in expected})
    sent = im.sent_fields(checked, spec)
    texts = F.coalesce(im.pointer_entries(F.col("sent")), F.create_map(F.lit(""), im.variant_text(F.col("sent"))))
    rows = sent.where("accepted").select("resource_type", "doc_id", "target_locale", "field", F.explode(texts).alias("pointer", "value")).collect()
    assert sorted(tuple(r) for r in rows) == sorted((*e[:5], e[6]) for e in expected)


def test_ties_and_rivals(spark):
    rows = [("posts", str(n), loc, "title", "", text) for n, (en, fr) in enumerate([("a", "é"), ("a", "z"), ("a", "é"), ("a", "z"), ("b", ""), ("", "c"), ("A", "x")]) for loc, text in (("en", en), ("fr", fr))]
    atoms = spark.createDataFrame(rows, "resource_type string, resource_id string, locale string, field string, pointer string, value string")
    assert sorted(tuple(r) for r in memory.translation_memory(atoms).collect()) == [("fr", "A", "x", 1, 0), ("fr", "a", "z", 2, 1)]
