"""Removal of lines and passages that an earlier document already has.

Lines are normalised and grouped over the whole corpus by a 64-bit digest.  The
occurrence with the smallest ``doc_id``, then the smallest offset, stays; all others go.
Passages inside lines or across line breaks are found by pieces whose ends depend only on
the words there, so copies are cut alike wherever they stand; up to a piece at either end
of a copied passage stays.
Only digests and offsets are shuffled.  A line that very many documents share is reduced
before the shuffle and split by Spark's skew handling in the join, never gathered.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sparklocale.llm.tables import stored, unused_names
from sparklocale.llm.text import in_chunks

MIN_WORDS = 10
#: Normalised characters of a passage, at least.
MIN_CHARS = 80
#: One word in so many ends a piece.
PIECE_WORDS = 6
#: Words; of scripts written without blanks, single characters.
_SIGNS = re.compile(r"[\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff]")
_WORDS = re.compile(r"[\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff]|[^\s\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff]+")


class PieceEnds(dict):
    """Whether a word ends a piece, kept while a worker meets the word again."""

    limit = 1_000_000

    def __missing__(self, word: str) -> bool:
        if len(self) >= self.limit:
            self.clear()
        ends = self[word] = zlib.crc32(word.encode()) % PIECE_WORDS == 0
        return ends


def word_places(text: str) -> tuple[str, np.ndarray, np.ndarray, list[str]]:
    """The words of a text in lower case, joined by blanks, with each word's start in the text,
    its length there, and the words themselves."""
    lower = text.lower()
    if len(lower) == len(text) and not _SIGNS.search(text):
        words = lower.split()
        joined = " ".join(words)
        if joined == lower.replace("\n", " "):  # so words stand where they stood
            sizes = np.fromiter(map(len, words), np.int64, len(words))
            return joined, np.cumsum(sizes + 1) - sizes - 1, sizes, words
    found = list(_WORDS.finditer(text))
    words = [m.group().lower() for m in found]
    places = np.array([m.span() for m in found], np.int64).reshape(-1, 2)
    return " ".join(words), places[:, 0], places[:, 1] - places[:, 0], words


def passages(text: str, ends: PieceEnds) -> tuple[list[int], list[int], list[int]]:
    """Starts, lengths and digests of the shortest run of pieces from each piece on that has
    ``MIN_CHARS`` characters."""
    joined, starts, sizes, words = word_places(text)
    n = len(words)
    marks = np.flatnonzero(np.fromiter(map(ends.__getitem__, words), bool, n)) + 1
    marks = np.unique(np.concatenate([[0], marks, [n]]))
    at = np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, n) + 1)])[marks]
    last = np.searchsorted(at, at + MIN_CHARS, side="right")
    first = np.flatnonzero(last < len(marks))
    a, b = marks[first], marks[last[first]]
    digests = [xxhash.xxh3_64_intdigest(joined[x:y].encode()) for x, y in zip(at[first].tolist(), (at[last[first]] - 1).tolist())]
    return starts[a].tolist(), (starts[b - 1] + sizes[b - 1] - starts[a]).tolist(), digests


def line_units(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Each line of at least ``min_words`` words and each passage: where it lies and its digest.

    Normalising lower-cases a line and makes white space single blanks.  ``start`` and
    ``length`` count characters of the text as it is.  Shorter lines are headings, list
    marks and the like, which repeat without being copies.  ``text_key`` tells apart the
    texts of rows that share a ``doc_id``, and ``again`` marks lines that their text already had.
    """

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ends = PieceEnds()
        for whole_batch in batches:
            for a, b in in_chunks(whole_batch["text"].tolist()):
                batch, starts, lengths, digests, counts, again = whole_batch.iloc[a:b], [], [], [], [], []
                for text in batch["text"].tolist():
                    found = passages(text or "", ends)
                    for every, own in zip((starts, lengths, digests), found):
                        every += own
                    again += [False] * len(found[0])
                    start, seen = 0, set()
                    for line in (text or "").split("\n"):
                        words = line.lower().split() if len(line) >= 2 * min_words - 1 else ()
                        if len(words) >= min_words:
                            digest = xxhash.xxh3_64_intdigest(" ".join(words).encode())
                            starts.append(start)
                            lengths.append(len(line))
                            digests.append(digest)
                            again.append(digest in seen)
                            seen.add(digest)
                        start += len(line) + 1
                    counts.append(len(starts))
                rows = np.repeat(np.arange(len(batch)), np.diff(counts, prepend=0))
                yield pd.DataFrame(
                    {
                        "doc_id": batch["doc_id"].astype("Int64").array.take(rows),
                        "text_key": batch["text_key"].to_numpy()[rows],
                        "start": starts,
                        "length": lengths,
                        "digest": np.array(digests, np.uint64).view(np.int64),
                        "again": again,
                    }
                )

    whole = docs.select(F.col("doc_id").cast("long"), F.hash("text").alias("text_key"), F.col("text").cast("string"))
    return whole.mapInPandas(split, "doc_id long, text_key int, start int, length int, digest long, again boolean")


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per stretch to remove, with the document that keeps it (its beginning, if
    several do): all units that a document with a smaller ``doc_id`` has, and lines that the
    same text had before.

    Units of rows without a ``doc_id`` go if any other document has them, and never the other
    way round.  Rows that share a ``doc_id`` never remove each other's lines.
    """
    units = stored(line_units(docs, min_words))  # texts are cut once, and read from here twice
    first = units.groupBy("digest").agg(F.min("doc_id").alias("kept_doc_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    earlier = F.col("kept_doc_id").isNotNull() & (F.col("doc_id").isNull() | (F.col("kept_doc_id") < F.col("doc_id")))
    gone = units.join(first, "digest").where(F.col("again") | earlier).drop("digest", "again")
    # Stretches that overlap become one.
    in_text = Window.partitionBy("doc_id", "text_key").orderBy("start", F.desc("length"))
    reached = F.max(F.col("start") + F.col("length")).over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") >= reached, F.lit(True)).cast("int")
    return (
        gone.withColumn("_opens", opens)
        .withColumn("_stretch", F.sum("_opens").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "text_key", "_stretch")
        .agg(F.min("start").alias("_start"), F.max(F.col("start") + F.col("length")).alias("_end"), F.min_by("kept_doc_id", "start").alias("kept_doc_id"))
        .select(
            "doc_id",
            "kept_doc_id",
            F.col("_start").cast("long").alias("start"),
            (F.col("_end") - F.col("_start")).cast("long").alias("length"),
            "text_key",
        )
    )


@F.pandas_udf(StringType())
def without_spans(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """Each text without the given (start, length) spans; whole lines go with their line breaks."""
    out = []
    for text, cuts in zip(texts, spans):
        if text is not None and cuts is not None:
            kept, at = [], 0
            for start, length in sorted((c["start"], c["length"]) for c in cuts):
                kept.append(text[at:start])
                at = start + length
                if text[at : at + 1] == "\n" and text[start - 1 : start] in ("", "\n"):
                    at += 1
            text = "".join([*kept, text[at:]])
        out.append(text)
    return pd.Series(out, dtype=object)


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with those lines cut out of ``text``; every row and column stays."""
    own_id, own_key, spans = unused_names(docs, "id", "key", "cuts")
    cuts = (
        repeated_lines(docs, min_words)
        .distinct()
        .groupBy(F.col("doc_id").alias(own_id), F.col("text_key").alias(own_key))
        .agg(F.collect_list(F.struct("start", "length")).alias(spans))
    )
    same = F.col(own_id).eqNullSafe(F.col("doc_id").cast("long")) & (F.col(own_key) == F.hash("text"))
    return docs.join(cuts, same, "left").withColumn("text", without_spans("text", spans)).select(*[F.col(f"`{c}`") for c in docs.columns])


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of ten words or more, and every passage, that an earlier document already has."""
    return repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("text_key")
