"""Fill-in-the-middle training texts.

A text is cut at two token boundaries into prefix, middle and suffix, and written in an
order that lets a left-to-right model learn to fill the middle.  One ``fullmatch`` of a
repeated group covers the whole text; the ends of the group's repetitions are the token
ends, so their number gives the number of tokens and any of them is a place to cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklocale.llm.text import in_chunks

#: Marks that open the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
RESULT = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"

#: Any number of tokens: white space with the word after it, or the white space at the end.
#: Possessive, as no token ever has to be given back; so memory holds only the repetitions.
TOKENS = r"([\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)*+"


def rearranged(texts: list[str], doc_ids: list[int | None], seed: int, plain_percent: int, suffix_first_percent: int) -> Iterator[tuple]:
    """``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of each text."""
    import regex

    tokens = regex.compile(TOKENS)
    for doc_id, text in zip(doc_ids, texts):
        ends = [0, *tokens.fullmatch(text).ends(1)]
        digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
        first, second, whether, order = (int.from_bytes(digest[i : i + 4], "big") for i in (0, 4, 8, 12))
        if not text or whether % 100 >= 100 - plain_percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
            yield len(ends) - 1, "plain", None, None, text
            continue
        a, b = sorted((ends[first % len(ends)], ends[second % len(ends)]))
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        if order % 100 < suffix_first_percent:
            yield len(ends) - 1, "spm", a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
        else:
            yield len(ends) - 1, "psm", a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, seed: int = 42, plain_percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """One row per document: its number of tokens ``n``, the ``form`` it takes, and ``output``.

    ``form`` is ``plain`` (unchanged), ``psm`` (prefix, suffix, middle) or ``spm`` (suffix,
    prefix, middle).  Cuts and form depend only on the seed and ``doc_id``, so reruns agree.
    Texts that are empty or already hold one of the marks stay plain; a null text counts as
    empty.  Repeated rows are treated alike, rows without an id share one draw, and columns
    other than ``doc_id`` and ``text`` are left out.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = [None if i is None or i != i else int(i) for i in batch["doc_id"].astype(object)]
            texts = [t or "" for t in batch["text"]]
            for a, b in in_chunks(texts):
                out = pd.DataFrame(
                    rearranged(texts[a:b], ids[a:b], seed, plain_percent, suffix_first_percent),
                    columns=["n", "form", "prefix_chars", "middle_chars", "output"],
                )
                out.insert(0, "doc_id", pd.array(ids[a:b], "Int64"))
                yield out.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    # Ids travel as text, as pandas would turn long ids beside a null into inexact numbers.
    return docs.select(F.col("doc_id").cast("string"), F.col("text").cast("string")).mapInPandas(run, RESULT)


def restored(output: Column, form: Column) -> Column:
    """The original text of an ``output``, from its form and the marks in it."""
    part = lambda i: F.element_at(F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1), i)
    return F.when(form == "psm", F.concat(part(2), part(4), part(3))).when(form == "spm", F.concat(part(3), part(4), part(2))).otherwise(output)


def fill_in_middle_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is cut, with checksums of its output and of the text restored from it."""
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return fill_in_middle(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        digest(F.col("output")).alias("output_sha256"),
        digest(restored(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )
