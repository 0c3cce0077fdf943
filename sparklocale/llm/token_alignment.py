"""Alignment of two tokenizers' tokens over the same bytes.

Where a token of each tokenizer ends at the same byte, the text is cut; between two cuts
lies a group of tokens that can only be matched together.  Tokens are linked when their
bytes overlap.

A stretch of text is described by a fragment: the tokens up to its first cut (they may
continue a group that began earlier), the groups closed inside, and the tokens after its
last cut (their group may go on).  Joining two neighbouring fragments closes at most one
group and gives a fragment again, whatever the order of joining.  So very long documents
are cut into byte ranges at arbitrary places, read by different tasks, and joined as a tree.

A pair of token ids is as strong as the number of documents that link it anywhere.  To
count that without moving every link, documents are gathered in blocks of bounded size,
each with its own list of distinct pairs; only those lists are joined across the corpus.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklocale.llm.byte_bpe import ByteBpe
from sparklocale.llm.tables import stored

#: Characters a single task reads of a document before the rest goes to others.
RANGE_CHARS = 65_536
#: Distinct links of documents that are counted together.
BLOCK_LINKS = 2_000_000
#: Fragments of a document that one task joins at a time.
FAN_IN = 8
#: Both tokenizers start a new token at a single blank between two other characters.
WORD_START = re.compile(r"(?<=\S) (?=\S)")
ID_BITS = 20

SUMMARY = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string"
COUNTED = f"block long, {SUMMARY}, slots binary, times binary, pairs array<long>, n_docs array<long>"
FRAGMENT = "document string, number long, doc_id long, good boolean, cut boolean, head_a array<long>, head_b array<long>, tail_a array<long>, tail_b array<long>, n_a long, n_b long, n_groups long, groups string, links array<long>"
#: Tokens are numbers: the byte where a token ends, then its id in the lowest bits.
NONE = np.empty(0, np.int64)


def ids(tokens: np.ndarray) -> np.ndarray:
    return tokens & ((1 << ID_BITS) - 1)


def ends(tokens: np.ndarray) -> np.ndarray:
    return tokens >> ID_BITS


class Fragment(NamedTuple):
    """What is known of a stretch of text; the default is the empty stretch.

    Without a ``cut`` all tokens are in the heads.  ``groups`` lists the closed groups and
    ``links`` the id pairs linked in them, repeats included.
    """

    head_a: np.ndarray = NONE
    head_b: np.ndarray = NONE
    cut: bool = False
    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    groups: str = ""
    links: np.ndarray = NONE
    tail_a: np.ndarray = NONE
    tail_b: np.ndarray = NONE

    def __add__(self, other: Fragment) -> Fragment:
        """This stretch with the one right after it."""
        both = lambda x, y: np.concatenate([x, y])
        if not self.cut:
            return other._replace(head_a=both(self.head_a, other.head_a), head_b=both(self.head_b, other.head_b))
        if not other.cut:
            return self._replace(tail_a=both(self.tail_a, other.head_a), tail_b=both(self.tail_b, other.head_b))
        parts = [self, closed(both(self.tail_a, other.head_a), both(self.tail_b, other.head_b)), other]
        return Fragment(
            self.head_a,
            self.head_b,
            True,
            sum(p.n_a for p in parts),
            sum(p.n_b for p in parts),
            sum(p.n_groups for p in parts),
            ";".join(p.groups for p in parts if p.n_groups),
            np.concatenate([p.links for p in parts]),
            other.tail_a,
            other.tail_b,
        )


def closed(a: np.ndarray, b: np.ndarray) -> Fragment:
    """The groups of all tokens between two cuts."""
    if not len(a):
        return Fragment(cut=True)
    ends_a, ends_b = ends(a), ends(b)
    cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
    # Between two neighbouring token ends of either kind lies one overlap, so one link.
    overlaps = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
    overlaps = overlaps[np.diff(overlaps, prepend=-1) > 0]
    links = ids(a)[np.searchsorted(ends_a, overlaps)] << ID_BITS | ids(b)[np.searchsorted(ends_b, overlaps)]
    place = np.concatenate([2 * np.searchsorted(cuts, ends_a), 2 * np.searchsorted(cuts, ends_b) + 1])
    order = np.argsort(place, kind="stable")
    place = place[order]
    # The mark after an id: 0 within a group's list, 1 between its lists, 2 after the group.
    mark = np.where(np.diff(place, append=-1) == 0, 0, np.where(place % 2, 2, 1))
    listed = "".join(written()[mark, ids(np.concatenate([a, b])[order])].tolist())[:-1]
    return Fragment(cut=True, n_a=len(a), n_b=len(b), n_groups=len(cuts), groups=listed, links=links)


@cache
def written(most: int = 1 << 16) -> np.ndarray:
    """Every id as text with each of the marks that can follow it."""
    return np.array([[f"{i}{mark}" for i in range(most)] for mark in ",|;"], dtype=object)


def fragment(a: np.ndarray, b: np.ndarray) -> Fragment:
    """The fragment of some neighbouring tokens of both tokenizers."""
    cuts = np.intersect1d(ends(a), ends(b), assume_unique=True)
    if not len(cuts):
        return Fragment(a, b)
    split = lambda tokens: np.split(tokens, np.searchsorted(ends(tokens), [cuts[0], cuts[-1]], side="right"))
    (head_a, inner_a, tail_a), (head_b, inner_b, tail_b) = split(a), split(b)
    return closed(inner_a, inner_b)._replace(head_a=head_a, head_b=head_b, tail_a=tail_a, tail_b=tail_b)


class Aligner:
    """Both tokenizers, with the bytes of their tokens.

    Piece tokens of each word are kept while a worker meets the word again, up to
    ``most_chars`` characters of words.
    """

    most_chars = 5_000_000

    def __init__(self, byte_file: str, piece_file: str):
        import sentencepiece

        self.a = ByteBpe(byte_file)
        self.b = b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        pieces = [b.id_to_piece(i) for i in range(b.get_piece_size())]
        if any(re.search("[^▁]▁", p) for p in pieces) or max(len(pieces), max(self.a.tokens)) >= written().shape[1]:
            raise ValueError("the vocabularies are too large or have tokens that reach into the next word")
        self.pieces = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.sizes_a = np.zeros(max(self.a.tokens) + 1, np.int64)
        self.sizes_a[list(self.a.tokens)] = [len(t) for t in self.a.tokens.values()]
        self.sizes_b = np.array([len(p) for p in self.pieces], np.int64)
        self.known, self.held = {}, 0

    def piece_ids(self, text: str) -> np.ndarray | None:
        """Ids of the pieces of a blank and ``text``; None if they don't spell it."""
        words = text.split(" ") if " ".join(text.split()) == text.replace("\n", " ") else WORD_START.split(text)
        if self.held > self.most_chars:
            self.known, self.held = {}, 0
        new = [w for w in words if w not in self.known]
        for word, coded in zip(new, self.b.encode(new, num_threads=1)):
            spelled = b"".join([self.pieces[i] for i in coded]) == f" {word}".encode()
            self.known[word] = np.array(coded, "<i4").tobytes() if spelled else None
            self.held += len(word)
        parts = [self.known[w] for w in words]
        return None if None in parts else np.frombuffer(b"".join(parts), "<i4").astype(np.int64)

    def tokens(self, text: str, first: int = 0) -> tuple[np.ndarray, np.ndarray] | None:
        """Tokens of both kinds for a blank and ``text``, starting at byte ``first``.

        None if the pieces don't spell the text; byte-level tokens always do.
        """
        b = self.piece_ids(text)
        if b is None:
            return None
        a = np.array(self.a.encode(f" {text}"), np.int64)
        return (first + np.cumsum(self.sizes_a[a])) << ID_BITS | a, (first + np.cumsum(self.sizes_b[b])) << ID_BITS | b

    def text(self, text: str) -> Fragment | None:
        """The groups of a whole text; None if one of the tokenizers doesn't spell it."""
        tokens = self.tokens(text)
        return tokens and closed(*tokens)

    def byte_range(self, text: str, first: int, low: int, high: int) -> Fragment | None:
        """The tokens that end after byte ``low`` and not after ``high``.

        ``text`` starts at byte ``first``, where both tokenizers start anew, and reaches
        at least to the end of the range.
        """
        tokens = self.tokens(text, first)
        return tokens and fragment(*(t[(low < ends(t)) & (ends(t) <= high)] for t in tokens))


def byte_ranges(text: str, size: int) -> Iterator[tuple[str, int, int, int]]:
    """Ranges of about ``size`` characters, cut anywhere, with the words that they touch.

    Yields the words, the byte where they start, and the first and last byte of the range.
    All are counted in the text with a blank before it.  A range holds at least one word
    start, so text without blanks isn't read again for each range.
    """
    from regex import compile

    backward = compile(r"(?r)(?<=\S) (?=\S)")
    edges, starts, at = [0], [0], size
    while at < len(text):
        found = backward.search(text, edges[-1] + 1, at + 2)
        if found:
            edges.append(at)
            starts.append(found.start())
        at += size
    edges.append(len(text))
    first = low = 0
    for i, start in enumerate(starts):
        stop = WORD_START.search(text, max(0, edges[i + 1] - 1)) if i + 1 < len(starts) else None
        while stop and stop.start() < edges[i + 1]:
            stop = WORD_START.search(text, stop.end())
        if i:
            first += len(text[starts[i - 1] : start].encode()) + (i == 1)
            low = high
        high = low + len(text[edges[i] : edges[i + 1]].encode()) + (i == 0)
        yield text[start + (i > 0) : stop.start() if stop else len(text)], first, low, high


def counted(summaries: Iterator[tuple[int | None, Fragment | None]], as_digest: bool) -> Iterator[pd.DataFrame]:
    """Rows of documents, and after each block of them a row with the block's distinct pairs."""
    columns = [c.split(" ")[0] for c in COUNTED.split(", ")]
    block, rows, pairs, held = uuid.uuid4().int >> 65, [], [], 0

    def finish() -> pd.DataFrame:
        distinct, slots, n = np.unique(np.concatenate([np.empty(0, np.int64), *pairs]), return_inverse=True, return_counts=True)
        at = 0
        for row, own in zip(rows, pairs):
            row[7] = slots[at : at + len(own)].astype("<i4").tobytes()
            at += len(own)
        out = pd.DataFrame([*rows, [block, None, 0, 0, 0, 0, None, None, None, distinct, n]], columns=columns)
        out["doc_id"] = pd.array([r[1] for r in rows] + [None], "Int64")
        return out

    for doc_id, whole in summaries:
        links, times = np.unique(whole.links if whole else NONE, return_counts=True)
        sizes = (whole.n_a, whole.n_b, whole.n_groups, len(whole.links)) if whole else (0, 0, 0, 0)
        groups = whole.groups if whole else ""
        if as_digest and groups:
            groups = hashlib.sha256(groups.encode()).hexdigest()
        rows.append([block, doc_id, *sizes, groups, None, times.astype("<i4").tobytes(), None, None])
        pairs.append(links)
        held += len(links) + 20 + len(groups) // 8
        if held >= BLOCK_LINKS:
            yield finish()
            block, rows, pairs, held = uuid.uuid4().int >> 65, [], [], 0
    if rows:
        yield finish()


def _row(document: str, number: int, doc_id: int | None, f: Fragment | None) -> tuple:
    good, f = f is not None, f or Fragment()
    return document, number, doc_id, good, f.cut, f.head_a, f.head_b, f.tail_a, f.tail_b, f.n_a, f.n_b, f.n_groups, f.groups, f.links


def _fragment(row) -> Fragment | None:
    if not row.good:
        return None
    return Fragment(row.head_a, row.head_b, row.cut, row.n_a, row.n_b, row.n_groups, row.groups, row.links, row.tail_a, row.tail_b)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=[c.split(" ")[0] for c in FRAGMENT.split(", ")])
    out["doc_id"] = pd.array([r[2] for r in rows], "Int64")
    return out


def long_documents(docs: DataFrame, files: tuple[str, str], range_chars: int) -> DataFrame:
    """One whole fragment for each document of more than ``range_chars`` characters."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                name = uuid.uuid4().hex  # fixed once the ranges are stored
                for number, (words, first, low, high) in enumerate(byte_ranges(text, range_chars)):
                    yield pd.DataFrame({"document": [name], "number": [number], "id": [doc_id], "words": [words], "first": [first], "low": [low], "high": [high]})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(*files)
        for batch in batches:
            for r in batch.itertuples():
                yield _frame([_row(r.document, r.number, None if r.id is None else int(r.id), aligner.byte_range(r.words, r.first, r.low, r.high))])

    def join(group: pd.DataFrame) -> pd.DataFrame:
        parts = [_fragment(r) for r in group.sort_values("number").itertuples()]
        whole = None if any(p is None for p in parts) else sum(parts, Fragment())
        first = group.iloc[0]
        return _frame([_row(first["document"], int(group["number"].min()) // FAN_IN, None if pd.isna(first["doc_id"]) else int(first["doc_id"]), whole)])

    ranges = stored(docs.mapInPandas(cut, "document string, number long, id string, words string, first long, low long, high long"))
    most = ranges.agg(F.max("number")).first()[0] or 0
    parts = ranges.repartition("document", "number").mapInPandas(read, FRAGMENT)
    while most:
        parts = parts.groupBy("document", F.floor(F.col("number") / FAN_IN)).applyInPandas(join, FRAGMENT)
        most //= FAN_IN
    return parts


def align(docs: DataFrame, byte_file: str, piece_file: str, as_digest: bool = False, range_chars: int = RANGE_CHARS) -> DataFrame:
    """One row per document: its aligned tokens and how common their links are.

    ``byte_file`` is a byte-level BPE vocabulary for ``tokenizers`` (a), ``piece_file`` a
    BPE model for ``sentencepiece`` (b); both read the text with a blank before it.
    ``groups`` lists the ids of each group as ``a1,a2|b1;a3|b2``, or is the SHA-256 of that
    list if ``as_digest``.  ``n_best`` counts the links whose pair is the most common one of
    its a id over all documents, and ``count_sum`` adds up all links' counts.

    Texts that are null or empty, or that one tokenizer doesn't spell exactly, have no
    tokens.  Repeated rows count as documents of their own; columns other than ``doc_id``
    and ``text`` are left out.
    """
    files = (byte_file, piece_file)
    read = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    number = lambda i: None if i is None or i != i else int(i)

    def short(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(*files)

        def summaries():
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"], batch["text"]):
                    yield number(doc_id), aligner.text(text) if text else None

        yield from counted(summaries(), as_digest)

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def summaries():
            for batch in batches:
                for r in batch.itertuples():
                    f = _fragment(r)
                    # A text starts and ends with a cut, so its open ends are groups too.
                    yield number(r.doc_id), f and Fragment(cut=True) + f + Fragment(cut=True)

        yield from counted(summaries(), as_digest)

    is_long = F.length("text") > range_chars
    rows = stored(
        read.where(~is_long)
        .mapInPandas(short, COUNTED)
        .unionByName(long_documents(read.where(is_long), files, range_chars).mapInPandas(whole, COUNTED))
    )
    entries = rows.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "n_docs")).alias("slot", "e")).select("block", "slot", "e.*")
    totals = entries.groupBy("pairs").agg(F.sum("n_docs").alias("n"))
    first = F.shiftright("pairs", ID_BITS)
    best = totals.groupBy(first.alias("a")).agg(F.max("n").alias("most"))  # one row per id of a vocabulary
    totals = totals.join(F.broadcast(best), first == F.col("a")).select("pairs", "n", (F.col("n") == F.col("most")).alias("best"))
    known = entries.join(totals, "pairs").select(F.col("block").alias("of_block"), "slot", "n", "best")

    def score(documents: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
        pairs = pairs.sort_values("slot")
        n, is_best = pairs["n"].to_numpy(np.int64), pairs["best"].to_numpy(np.int64)
        sums = []
        for slots, times in zip(documents["slots"], documents["times"]):
            slots, times = np.frombuffer(slots, "<i4"), np.frombuffer(times, "<i4")
            sums.append((int(is_best[slots] @ times), int(n[slots] @ times)))
        out = documents.drop(columns=["block", "slots", "times"])
        out["n_best"], out["count_sum"] = [s[0] for s in sums], [s[1] for s in sums]
        out["doc_id"] = pd.array([number(i) for i in out["doc_id"]], "Int64")
        return out

    documents = rows.where("pairs is null").select("block", F.col("doc_id").cast("string"), *"n_a n_b n_groups n_links groups slots times".split())
    return documents.groupBy("block").cogroup(known.groupBy("of_block")).applyInPandas(score, f"{SUMMARY}, n_best long, count_sum long")


def aligned_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers align in every document, with a checksum of the groups.

    The folder defaults to the one TOKENIZER_DIR names; it holds ``byte_bpe_50k.json`` and
    ``piece_bpe_32k.model``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    aligned = align(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"), as_digest=True)
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
