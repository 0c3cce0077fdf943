"""Fill-in-the-middle texts against the definition, applied token by token.

All texts are made up for the test.
"""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from sparklocale.llm.fill_middle import fill_in_middle, fill_in_middle_digests, restored

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text):
    units = TOKEN.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    pieces = ["a", "word", "é", "日本語", "😀", " ", "  ", "\n", "\t", "\x0b", " ", "<P", ">", "<", "S>", "M"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(400)]
    texts += ["", None, " ", "\n\n", "x", "has <P> inside", "<M>", "word " * 50_000, "x" * 200_000, " " * 200_000]
    numbered = [(i * 7_000_000_000_001, t) for i, t in enumerate(texts)]
    return numbered + [numbered[3], (None, "no id at all"), (None, None), (-5, "below zero here")]


def test_matches_the_definition(spark, rows):
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, output string, n int").repartition(3)
    got = fill_in_middle(docs).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    key = lambda r: tuple((x is not None, x) for x in r)
    assert sorted(map(tuple, got), key=key) == sorted(((i, *expected(i, t or ""), t or "") for i, t in rows), key=key)
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}


def test_other_shares(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").where("text != '' and text not rlike '<[PSM]>'")
    forms = lambda **shares: {r["form"] for r in fill_in_middle(docs, **shares).collect()}
    assert forms(plain_percent=100) == {"plain"}
    assert forms(plain_percent=0, suffix_first_percent=0) == {"psm"}
    assert forms(plain_percent=0, suffix_first_percent=100) == {"spm"}


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_every_document_comes_back(spark, data_root):
    got = fill_in_middle_digests(spark, f"{data_root}/sf0.001").alias("g")
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    whole = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("original"))
    joined = got.join(whole, "doc_id")
    assert joined.count() == docs.count() == joined.where("restored_sha256 = original").count()
