"""Personal data found by form against plain patterns, and revealing words by their surroundings.

All addresses, numbers and names are made up for the test.
"""

import random
import re

import pytest
from pyspark.sql import functions as F

from sparklocale.llm import private_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def passes(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {
        "email": True,
        "ip": all(int(p) <= 255 for p in match.split(".")) if kind == "ip" else None,
        "card": 14 <= len(digits) <= 19 and luhn(digits),
        "phone": 10 <= len(digits) <= 15,
    }[kind]


def by_form(text):
    return sorted(
        (m.start(), n, m.end(), kind)
        for n, (kind, pattern) in enumerate(PATTERNS.items())
        for m in re.finditer(pattern, text)
        if passes(kind, m.group())
    )


def odd_texts(rng):
    parts = ["a@b.c", "@", ".", "_", "%", "x", "é", "😀", " ", "-", "1", "25", "256", "0", "+4", "(0)", "\n", "b-", "4111 1111 1111 1111", "10.0.0.1", "+49 30 1234567"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(1_500)]
    texts += ["4111111111111111", "4111-1111-1111-1111 2", "1.2.3.4.5.6.7.8", "001.002.003.004", "a@b.c_d@e.f", "a@b.c.+x@y.z", "", None]
    return texts + ["9" * 100_000, "x" * 100_000, "a@b" + ".c" * 50_000, "+1" + " " * 100_000, "1 " * 50_000]


def test_forms_match_plain_patterns(spark):
    texts = odd_texts(random.Random(13))
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + [rows[0], (None, "me@here.org", "x"), (None, None, "x")], "doc_id long, text string, spans string").repartition(4)
    got = private_data.find_private(docs).collect()
    assert len(got) == len(rows) + 3
    for r in got:
        text = (texts[r["doc_id"]] or "") if r["doc_id"] is not None else None
        if text is None:
            assert len(r["spans"]) in (0, 1)
            continue
        expected = by_form(text)
        assert [(s["start"], s["end"], s["kind"]) for s in r["spans"] if s["kind"] != "term"] == [(a, b, k) for a, _, b, k in expected], text[:200]
        assert [r[f"n_{k}"] for k in PATTERNS] == [sum(e[3] == k for e in expected) for k in PATTERNS]


@pytest.fixture(scope="module")
def letters():
    """Letters to and about one person, among many texts that don't mention them."""
    rng = random.Random(3)
    common = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(150)]
    prose = lambda n: " ".join(rng.choices(common, k=n))
    texts = [f"{prose(20)} Zenobia Quill <zq@mail.example> {prose(20)}" for _ in range(6)]
    texts += [f"{prose(30)} Zenobia {prose(10)}"] + [prose(40) for _ in range(200)]
    copied = f"{prose(10)} Rarely copied@mail.example {prose(10)}"
    return texts + [copied] * 20


def test_words_that_reveal_a_person(spark, letters):
    docs = spark.createDataFrame(list(enumerate(letters)), "doc_id long, text string")
    found = private_data.find_private(docs)
    spans = {r["doc_id"]: [(letters[r["doc_id"]][s["start"] : s["end"]], s["kind"]) for s in r["spans"]] for r in found.collect()}
    assert all(spans[i] == [("Zenobia", "term"), ("Quill", "term"), ("zq@mail.example", "email")] for i in range(6))
    assert spans[6] == [("Zenobia", "term")]
    assert all(s == [] for i, s in spans.items() if 6 < i < 207)
    assert all(spans[i] == [("copied@mail.example", "email")] for i in range(207, 227))


def test_sanitised_texts(spark, letters):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(letters)] + [(None, None, "null")], "doc_id long, text string, _row string")
    safe = private_data.sanitise(docs)
    assert safe.columns == docs.columns
    got = {r["doc_id"]: r["text"] for r in safe.collect()}
    assert got[None] is None and len(got) == len(letters) + 1
    assert not any(re.search("Quill|Zenobia|@", t) for t in got.values() if t)
    assert "[email]" in got[0] and got[100] == letters[100]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert private_data.find_private(empty).collect() == [] and private_data.sanitise(empty).collect() == []


def test_registered_columns(spark, data_root):
    got = private_data.private_data_spans(spark, f"{data_root}/sf0.001")
    assert got.columns == ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"]
    assert got.count() == spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").count()
    assert got.where("spans = ''").select(F.first("base_sha256")).first()[0].startswith("e3b0c442")
