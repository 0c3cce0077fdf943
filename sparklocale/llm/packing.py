"""Packing of documents into training sequences of a fixed length.

Tokenised documents are cut into pieces no longer than a sequence, and pieces are packed
into sequences by local search.  A start by best fit is improved by moving one document,
or exchanging one or two for one, between sequences that aren't full, always so that the
sum of squared fills grows.  That drains the emptiest sequences until they disappear.

Pieces are packed in blocks of a fixed size where they are read, so memory doesn't grow with
the corpus; a block of four thousand pieces wastes at most about one sequence more than
packing everything at once.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklocale.llm.byte_bpe import ByteBpe
from sparklocale.llm.text import in_chunks

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
SEQUENCE = 1024
END_OF_DOCUMENT = 2
BLOCK = 4_000


class PieceIds:
    """Token ids of whole texts, as little-endian 32-bit bytes.

    Texts that spell out an added token, such as an end mark, are left to ``tokenizers``,
    which gives it the token's own id.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = ByteBpe(tokenizer_file)

    def of(self, text: str | None) -> bytes:
        """The ids of a text; null counts as empty."""
        if not text:
            return b""
        if any(token in text for token in self.tokenizer.added):
            return np.array(self.tokenizer.loaded.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        return np.array(self.tokenizer.encode(text), dtype="<u4").tobytes()


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int = END_OF_DOCUMENT, most: int = SEQUENCE, keep_ids: bool = False) -> DataFrame:
    """Each document's token ids and ``end_id``, in pieces of at most ``most`` tokens.

    Only longer documents are cut, and all their pieces but the first are full.  A piece
    has its document's ``doc_id``, its number, the tokens before it, its length and a
    CRC-32 of its ids; ``keep_ids`` adds the ids themselves.
    """
    return _read(docs).mapInPandas(lambda batches: cut(batches, tokenizer_file, end_id, most, keep_ids), PIECES + ", ids array<int>" * keep_ids)


def _read(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def cut(batches: Iterator[pd.DataFrame], tokenizer_file: str, end_id: int, most: int, keep_ids: bool) -> Iterator[pd.DataFrame]:
    """Pieces of the documents of a task, about two million characters at a time."""
    ids_of, end = PieceIds(tokenizer_file), np.array([end_id], dtype="<u4").tobytes()
    for batch in batches:
        texts, names = batch["text"].tolist(), batch["doc_id"].tolist()
        for a, b in in_chunks(texts):
            rows = []
            for name, text in zip(names[a:b], texts[a:b]):
                ids = ids_of.of(text) + end
                n = len(ids) // 4
                first = n % most or most
                for piece, stop in enumerate(range(first, n + 1, most)):
                    start = max(0, stop - most) if piece else 0
                    part = ids[4 * start : 4 * stop]
                    rows.append((name, piece, start, stop - start, zlib.crc32(part)) + ((np.frombuffer(part, "<u4").astype("i4"),) if keep_ids else ()))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids)
            out["doc_id"] = out["doc_id"].astype("Int64")
            yield out


def _largest(mask: int, most: int) -> int:
    """The largest number up to ``most`` whose bit is set; 0 for none."""
    return (mask & ((1 << (most + 1)) - 1)).bit_length() - 1 if most > 0 and mask & ((1 << (most + 1)) - 2) else 0


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Longest first, each item into the fullest bin that still takes it."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0  # bit r is set when some bin has room r
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        need = lengths[i]
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            b = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, b = size, len(bins)
            bins.append([])
        bins[b].append(i)
        if room > need:
            with_room[room - need].append(b)
            rooms |= 1 << (room - need)
    return bins


def local_search(bins: list[list[int]], lengths: list[int], size: int) -> list[list[int]]:
    """Exchange items between underfull bins while that raises the sum of squared fills.

    For the fullest bin first, the search looks for the exchange that fills it best: an
    item moved in, or one or two of its items replaced by one longer item, or one item by
    two from another bin.  The sum of squares is bounded and grows with each step, so the
    search ends; empty bins are left out of the result.
    """
    fill = [sum(lengths[i] for i in b) for b in bins]
    open_bins = {b for b in range(len(bins)) if 0 < fill[b] < size}
    if sum(fill[b] for b in open_bins) > (len(open_bins) - 1) * size:
        return [b for b in bins if b]  # not one bin could be saved
    where: list[dict[int, int]] = [{} for _ in range(size + 1)]  # length -> item -> its bin
    present = 0
    for b in open_bins:
        for i in bins[b]:
            where[lengths[i]][i] = b
            present |= 1 << lengths[i]

    def take(i: int) -> None:
        nonlocal present
        del where[lengths[i]][i]
        if not where[lengths[i]]:
            present ^= 1 << lengths[i]

    def put(i: int, b: int) -> None:
        nonlocal present
        where[lengths[i]][i] = b
        present |= 1 << lengths[i]

    def partner(b: int, low: int, high: int, out: int) -> tuple[int, int] | None:
        """The longest item over ``low`` up to ``high`` in another bin that was emptier than
        ``b`` will be; of each length the search looks at a few items."""
        length = _largest(present, min(high, size))
        while length > low:
            for i, other in islice(where[length].items(), 8):
                if other != b and fill[b] + length - out > fill[other]:
                    return i, other
            length = _largest(present, length - 1)
        return None

    changed = True
    while changed:
        changed = False
        for b in sorted(open_bins, key=lambda b: -fill[b]):
            while b in open_bins and fill[b]:
                room, best = size - fill[b], None
                own = bins[b]
                leaving = [(), *((i,) for i in own), *((i, j) for k, i in enumerate(own) for j in own[k + 1 :])]
                for gone in leaving:
                    out = sum(lengths[i] for i in gone)
                    found = partner(b, out, out + room, out)
                    if found and (best is None or lengths[found[0]] - out > best[0]):
                        best = (lengths[found[0]] - out, gone, (found[0],), found[1])
                    if best and best[0] == room:
                        break
                if best is None or best[0] < room:
                    for i in own:  # one of its items for two of another bin
                        first = partner(b, 0, lengths[i] + room - 1, lengths[i])
                        if first:
                            left = lengths[i] + room - lengths[first[0]]
                            pair = [j for j in bins[first[1]] if j != first[0] and lengths[j] <= left]
                            if pair:
                                j = max(pair, key=lengths.__getitem__)
                                gain = lengths[first[0]] + lengths[j] - lengths[i]
                                if gain > (best[0] if best else 0) and fill[b] + gain > fill[first[1]]:
                                    best = (gain, (i,), (first[0], j), first[1])
                if best is None:
                    break
                gain, gone, come, other = best
                bins[b] = [i for i in own if i not in gone] + list(come)
                bins[other] = [i for i in bins[other] if i not in come] + list(gone)
                fill[b], fill[other] = fill[b] + gain, fill[other] - gain
                for i in come:
                    where[lengths[i]][i] = b
                for i in gone:
                    where[lengths[i]][i] = other
                for x in (b, other):
                    if fill[x] in (0, size) and x in open_bins:
                        open_bins.remove(x)
                        for i in bins[x]:
                            take(i)
                changed = True
    return [b for b in bins if b]


def place(pieces: Iterator[pd.DataFrame], size: int = SEQUENCE, block: int = BLOCK) -> Iterator[pd.DataFrame]:
    """The pieces of a task with ``sequence_id`` and ``offset``, each sequence filled from 0
    without gaps.

    A task holds ``block`` to twice as many pieces at a time and packs its last ones
    together with the block before them.  Sequence ids are unique, not dense.
    """
    used, held, rows = TaskContext.get().partitionId() << 40, [], 0

    def packed(together: pd.DataFrame) -> pd.DataFrame:
        nonlocal used
        lengths = together["length"].tolist()
        sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        for used, b in enumerate(local_search(best_fit(lengths, size), lengths, size), used + 1):
            at = 0
            for i in b:
                sequence[i], offset[i] = used, at
                at += lengths[i]
        return together.assign(sequence_id=sequence, offset=offset)

    for batch in pieces:
        held.append(batch)
        rows += len(batch)
        while rows >= 2 * block:
            together = pd.concat(held, ignore_index=True)
            yield packed(together.iloc[:block].reset_index(drop=True))
            held, rows = [together.iloc[block:]], rows - block
    if rows:
        yield packed(pd.concat(held, ignore_index=True))


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE, keep_ids: bool = True) -> DataFrame:
    """Tokenise and pack ``docs``: one row per piece with its place in a sequence and, unless
    ``keep_ids`` is off, its token ids.

    Every task packs the documents it reads, so nothing is shuffled or stored; it leaves at
    most about one sequence unfilled.  Null texts count as empty, and an empty document is
    its end token alone; repeated rows are packed as often as they occur.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return place(cut(batches, tokenizer_file, END_OF_DOCUMENT, size, keep_ids), size)

    return _read(docs).mapInPandas(run, PIECES + ", ids array<int>" * keep_ids + ", sequence_id long, offset long")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """The place of every document in sequences of at most 1024 tokens, with checksums for
    the token ids.

    The tokenizer defaults to ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file, keep_ids=False)
