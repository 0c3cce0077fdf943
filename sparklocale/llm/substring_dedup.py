"""Removal of byte strings that an earlier document already has.

Every 50-byte string is keyed by the smallest hash among the 24-byte strings inside it, so
equal strings always have the same anchor at the same place.  A run is a stretch of
neighbouring strings with one anchor.  Three exchanges between blocks of documents settle
which strings occur earlier, each over what the one before left open:

1. anchors: those that only one document has, most of the corpus, are done;
2. whole runs: a run that an earlier document has too is removed as a whole;
3. single strings, where runs with one anchor differ, which is at the ends of passages.

Texts are shuffled once, and memory is bounded by the size of a block.  Hashes have 64 bits.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklocale.llm.text import mix

LENGTH, ANCHOR = 50, 24
BLOCK_BYTES = 1_500_000
STRETCH = 40_000
#: Documents without an id rank last.
LAST = np.iinfo(np.int64).max
ASKED = "block long, bucket long, keys binary, runs binary, docs binary, at binary"
ANSWERED = "block long, at binary, code int"


def _pack(values: np.ndarray) -> bytes:
    """Rising numbers as compressed differences."""
    return zlib.compress(np.diff(values.astype(np.int64), prepend=0).tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zlib.decompress(packed), np.int64))


def hashes(data: np.ndarray, length: int) -> np.ndarray:
    """The hash of ``length`` bytes from each position on, put together from hashes of
    1, 2, 4 ... bytes."""
    part, size = mix(data.astype(np.uint64) + np.uint64(1)), 1
    out, done = None, 0
    while True:
        if length & size:
            out = part if out is None else mix(out[: len(part) - done]) + part[done:]
            done += size
        if 2 * size > length:
            return out
        part, size = mix(part[:-size]) + part[size:], 2 * size


class Block:
    """The texts of a block in a row, with the runs of their 50-byte strings."""

    def __init__(self, rows: pd.DataFrame):
        self.rows = rows.assign(rank=rows["doc_id"].astype("Int64").fillna(LAST).astype("int64"), text=rows["text"].fillna("")).sort_values(["rank", "text"], ignore_index=True)
        self.texts = [t.encode() for t in self.rows["text"]]
        lengths = np.array([len(t) for t in self.texts])
        self.ends = np.cumsum(lengths)
        self.data = np.frombuffer(b"".join(self.texts), np.uint8)
        self.first = self.last = np.empty(0, np.int64)
        self.anchors = np.empty(0, np.uint64)
        if len(self.data) >= LENGTH:
            self._find_runs()

    def _stretches(self) -> Iterator[tuple[int, np.ndarray]]:
        """The bytes in stretches that stay in the processor's cache, each with what the
        strings that start in it need beyond its end."""
        for start in range(0, len(self.data) - LENGTH + 1, STRETCH):
            yield start, self.data[start : start + STRETCH + LENGTH - 1]

    def _find_runs(self) -> None:
        whole = np.ones(len(self.data), bool)  # whether a string fits into its text here
        for start, end in zip(self.ends - [len(t) for t in self.texts], self.ends):
            whole[max(start, end - LENGTH + 1) : end] = False
        first, last, place, anchors = [], [], [], []
        for start, data in self._stretches():
            short = hashes(data, ANCHOR)
            # The hash decides and the position breaks ties, towards the left.
            low = (short & ~np.uint64(0xFFFFFFFF)) | np.arange(len(short), dtype=np.uint64)
            width, window = 1, LENGTH - ANCHOR + 1
            while 2 * width <= window:
                low, width = np.minimum(low[:-width], low[width:]), 2 * width
            if width < window:
                low = np.minimum(low[: len(low) - (window - width)], low[window - width :])
            inside = np.flatnonzero(whole[start : start + len(low)])
            at = (low[inside] & np.uint64(0xFFFFFFFF)).astype(np.int64)
            new = np.flatnonzero(np.diff(at, prepend=-1))
            first.append(inside[new] + start)
            last.append(inside[np.append(new[1:], len(inside))[: len(new)] - 1] + start)
            place.append(at[new] + start)
            anchors.append(short[at[new]])
        first, last, place, anchors = map(np.concatenate, (first, last, place, anchors))
        new = np.flatnonzero(np.diff(place, prepend=-1))  # a run can go on in the next stretch
        self.first, self.anchors = first[new], anchors[new]
        self.last = last[np.append(new[1:], len(last))[: len(new)] - 1]

    @cached_property
    def strings(self) -> np.ndarray:
        """Hash of the 50-byte string at each position."""
        return np.concatenate([hashes(data, LENGTH) for _, data in self._stretches()])

    def runs(self, which: np.ndarray) -> np.ndarray:
        """A hash of all the bytes of a run: its first and last string cover them."""
        first, last = self.first[which], self.last[which]
        return mix(mix(self.strings[first]) + self.strings[last]) + (last - first).astype(np.uint64)

    def ask(self, block: int, buckets: int, keys: np.ndarray, at: np.ndarray, start: np.ndarray, runs: np.ndarray | None = None) -> pd.DataFrame:
        """Messages to the buckets of ``keys``; ``at`` is what the answer will name."""
        docs = self.rows["rank"].to_numpy()[np.searchsorted(self.ends, start, side="right")]
        bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        out = []
        for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(order) else []:
            out.append((block, int(bucket[part[0]]), keys[part].tobytes(), runs[part].tobytes() if runs is not None else b"", _pack(docs[part]), _pack(at[part])))
        return pd.DataFrame(out, columns=["block", "bucket", "keys", "runs", "docs", "at"])


def _gathered(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group number of each key, its document, and the message it came with."""
    keys = [np.frombuffer(k, np.uint64) for k in rows["keys"]]
    group = np.unique(np.concatenate(keys), return_inverse=True)[1]
    return group, np.concatenate([_unpack(d) for d in rows["docs"]]), np.repeat(np.arange(len(keys)), [len(k) for k in keys])


def _least(group: np.ndarray, values: np.ndarray) -> np.ndarray:
    out = np.full(group.max() + 1, LAST)
    np.minimum.at(out, group, values)
    return out


def _reply(rows: pd.DataFrame, message: np.ndarray, codes: np.ndarray) -> pd.DataFrame:
    """For each message and code over 0, which of its places got that code."""
    out = []
    ends = np.searchsorted(message, np.arange(len(rows) + 1))
    for i, (block, at) in enumerate(zip(rows["block"], rows["at"])):
        own = codes[ends[i] : ends[i + 1]]
        if own.any():
            places = _unpack(at)
            out += [(block, _pack(places[own == c]), int(c)) for c in np.unique(own[own > 0])]
    return pd.DataFrame(out, columns=["block", "at", "code"])


def _places(answers: pd.DataFrame, code: int) -> np.ndarray:
    found = [_unpack(at) for at, c in zip(answers["at"], answers["code"]) if c == code]
    return np.sort(np.concatenate(found)) if found else np.empty(0, np.int64)


SHARED, COVERED, OPEN = 1, 2, 3


def drop_repeated_substrings(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, the removed ``spans`` (byte offset
    and length) and ``kept``, the remaining bytes, of every row.

    A byte goes if it lies in a 50-byte string that also starts in a document with a
    smaller ``doc_id``.  Null texts are empty.  Rows that share an id, or have none, leave
    each other alone.
    """
    whole = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    blocks = (whole.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    buckets = blocks // 8 + 1
    dealt = whole.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks))).groupBy("block")

    def ask_anchors(rows: pd.DataFrame) -> pd.DataFrame:
        b = Block(rows)
        return b.ask(int(rows["block"].iloc[0]), buckets, b.anchors, np.arange(len(b.first)), b.first)

    def find_shared(rows: pd.DataFrame) -> pd.DataFrame:
        group, doc, message = _gathered(rows)
        shared = _least(group, doc) < -_least(group, -doc)
        return _reply(rows, message, shared[group] * SHARED)

    def ask_runs(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        b, which = (Block(rows), _places(answers, SHARED)) if len(answers) else (None, None)
        return b.ask(int(rows["block"].iloc[0]), buckets, b.anchors[which], which, b.first[which], b.runs(which)) if b else pd.DataFrame(columns=["block", "bucket", "keys", "runs", "docs", "at"])

    def compare_runs(rows: pd.DataFrame) -> pd.DataFrame:
        group, doc, message = _gathered(rows)
        run = np.unique(np.stack([group.astype(np.uint64), np.concatenate([np.frombuffer(r, np.uint64) for r in rows["runs"]])]), axis=1, return_inverse=True)[1].ravel()
        earliest = _least(run, doc)[run]
        # An anchor stays open when one of its runs is missing from its first document.
        unsettled = -_least(group, -earliest) > _least(group, earliest)
        return _reply(rows, message, np.where(earliest < doc, COVERED, np.where(unsettled[group], OPEN, 0)))

    def ask_strings(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        if not len(answers):
            return pd.DataFrame(columns=["block", "bucket", "keys", "runs", "docs", "at"])
        b, block = Block(rows), int(rows["block"].iloc[0])
        which = _places(answers, OPEN)
        sizes = b.last[which] - b.first[which] + 1
        start = np.repeat(b.first[which] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        asked = b.ask(block, buckets, b.strings[start], start, start)
        # What is settled already is a note to the block itself.
        done = pd.DataFrame([(block, block % buckets, b"", b"", b"", _pack(_places(answers, COVERED)))], columns=asked.columns)
        return pd.concat([asked, done]) if len(asked) else done

    def compare_strings(rows: pd.DataFrame) -> pd.DataFrame:
        note = rows["docs"].map(len) == 0
        notes = rows.loc[note, ["block", "at"]].assign(code=COVERED)
        rows = rows[~note]
        if not len(rows):
            return notes
        group, doc, message = _gathered(rows)
        found = _reply(rows, message, (_least(group, doc)[group] < doc) * SHARED)
        return pd.concat([notes, found]) if len(found) else notes

    def cut(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        b = Block(rows)
        change = np.zeros(len(b.data) + 1, np.int64)
        runs, strings = _places(answers, COVERED), _places(answers, SHARED)
        for first, last in ((b.first[runs], b.last[runs]), (strings, strings)):
            np.add.at(change, first, 1)
            np.add.at(change, last + LENGTH, -1)
        gone = np.cumsum(change[:-1]) > 0
        out, start = [], 0
        for text, end in zip(b.texts, b.ends.tolist()):
            own = gone[start:end]
            edges = np.flatnonzero(np.diff(own, prepend=False, append=False)).tolist()
            spans = [{"start": x, "length": y - x} for x, y in zip(edges[::2], edges[1::2])]
            out.append((len(text), int(own.sum()), len(spans), spans, b.data[start:end][~own].tobytes() if spans else text))
            start = end
        columns = ["n_bytes", "n_removed", "n_spans", "spans", "kept"]
        return pd.concat([b.rows[["doc_id"]].astype("Int64"), pd.DataFrame(out, columns=columns)], axis=1)

    by_block, by_bucket = (lambda df: df.groupBy("block")), (lambda df: df.groupBy("bucket"))
    shared = by_bucket(dealt.applyInPandas(ask_anchors, ASKED)).applyInPandas(find_shared, ANSWERED)
    runs = by_bucket(dealt.cogroup(by_block(shared)).applyInPandas(ask_runs, ASKED)).applyInPandas(compare_runs, ANSWERED)
    strings = by_bucket(dealt.cogroup(by_block(runs)).applyInPandas(ask_strings, ASKED)).applyInPandas(compare_strings, ANSWERED)
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, spans array<struct<start: long, length: long>>, kept binary"
    return dealt.cogroup(by_block(strings)).applyInPandas(cut, schema)


def repeated_document_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document an earlier one already has, and a digest of the rest."""
    found = drop_repeated_substrings(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
