"""Polls and confirms replayed against the queue, clearing only what was delivered.

A poll takes the first entries of the queue that are still there, so what it delivers hangs on
every confirm before it.  But it only ever reads forward: what happens to an entry never depends
on entries behind it.  So the queue is cut into blocks in queue order, and each block replays
the requests that reach it in order of time.  A poll whose page isn't full at the end of a block
asks the next one for the rest.  All blocks run at once; those that polls reach from the
block before run again with these requests, until no block asks for anything new.
"""

from __future__ import annotations

from functools import reduce
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .changes import numbered_queue

_RESULT = "block long, entry_id long, first_poll long, cleared_by long, spared boolean, request_id long, open int"


def following(links: list[int], i: int) -> int:
    """The first place from ``i`` on that links to itself; places on the way are relinked to it."""
    end = i
    while links[end] != end:
        end = links[end]
    while i != end:
        links[i], i = end, links[i]
    return end


def replay_block(entries: pd.DataFrame, requests: pd.DataFrame) -> pd.DataFrame:
    """What happens to a block's entries, and the polls that it can't fill."""
    entries = entries.sort_values("ordinal")
    requests = requests.sort_values(["requested", "request_id"])
    times, size = entries["updated"].to_numpy(), len(entries)
    first, cleared, spared = [None] * size, [None] * size, np.zeros(size, bool)
    queued, unseen = list(range(size + 1)), list(range(size + 1))
    delivered: list[int] = []
    unfilled = []
    present = np.searchsorted(times, requests["requested"].to_numpy(), "right").tolist()
    bounds = np.searchsorted(times, requests["bound"].to_numpy(), "right").tolist()
    for request, wanted, here, bound in zip(requests["request_id"].tolist(), requests["open"].tolist(), present, bounds):
        if wanted:  # a poll
            i = following(queued, bound)
            while wanted and i < here:
                if first[i] is None:
                    first[i], unseen[i] = request, i + 1
                    heappush(delivered, i)
                wanted -= 1
                i = following(queued, i + 1)
            if wanted and here == size:
                unfilled.append((request, wanted))
            continue
        reach = min(here, bound)
        while delivered and delivered[0] < reach:
            i = heappop(delivered)
            cleared[i], queued[i] = request, i + 1
        i = following(unseen, 0)
        while i < reach:
            spared[i], unseen[i] = True, i + 1
            i = following(unseen, i + 1)
    block = entries["block"].iloc[0] if size else -1
    out = pd.DataFrame({"entry_id": entries["entry_id"].tolist(), "first_poll": first, "cleared_by": cleared, "spared": spared}, dtype=object)
    more = pd.DataFrame(unfilled if size else [], columns=["request_id", "open"], dtype=object)
    out = pd.concat([out, more], ignore_index=True).assign(block=block)
    return out.astype({c: "Int64" for c in ("block", "entry_id", "first_poll", "cleared_by", "request_id", "open")} | {"spared": "boolean"})[
        [c.split()[0] for c in _RESULT.split(", ")]
    ]


def replay_sessions(pending: DataFrame, requests: DataFrame, block_size: int = 1_000_000) -> DataFrame:
    """Per queue entry: ``entry_id, first_poll, cleared_by, spared``.

    ``requests`` holds ``request_id, requested_at, limit, cursor_at``; ``limit`` is null for
    confirms.  Confirms without a time clear nothing.  Entries without a time are never queued.
    Only block bounds and which blocks to run again come to the driver, a few numbers a block.
    """
    queue = numbered_queue(pending.where("updated_at IS NOT NULL"))
    queue = queue.select("entry_id", "ordinal", F.unix_micros("updated_at").alias("updated"), F.floor(F.col("ordinal") / block_size).alias("block"))
    edges = queue.groupBy("block").agg(F.min("updated"), F.max("updated")).orderBy("block").collect()
    never = pending.select("entry_id", *(F.lit(None).cast("long").alias(c) for c in ("first_poll", "cleared_by")), F.lit(False).alias("spared")).where("updated_at IS NULL")
    if not edges:
        return never
    firsts, lasts = (F.array(*(F.lit(e[i]) for e in edges)) for i in (1, 2))
    known = requests.where("limit IS NOT NULL OR cursor_at IS NOT NULL").select(
        "request_id",
        F.unix_micros("requested_at").alias("requested"),
        F.coalesce(F.unix_micros("cursor_at"), F.lit(-(1 << 62))).alias("bound"),
        F.coalesce("limit", F.lit(0)).cast("int").alias("open"),
    )
    # A poll starts in the first block with later entries, a confirm reaches all with earlier ones.
    start = F.size(F.filter(lasts, lambda last: last <= F.col("bound")))
    reached = F.size(F.filter(firsts, lambda first: first <= F.least("bound", "requested")))
    blocks = F.when(F.col("open") > 0, F.array(start)).when(reached > 0, F.sequence(F.lit(0), reached - 1))
    asked = materialize(known.withColumn("block", F.explode(blocks.cast("array<long>"))))

    runs: list[DataFrame] = []
    newest: dict[int, int] = {}
    marks: dict[int, tuple] = {}
    again, passed = set(range(len(edges))), None

    def current(condition: str) -> DataFrame:
        frames = [run.where(F.col("block").isin([b for b, n in newest.items() if n == i])) for i, run in enumerate(runs) if i in newest.values()]
        return reduce(DataFrame.unionByName, frames).where(condition)

    while again:
        inputs = asked if passed is None else asked.unionByName(passed)
        chosen = F.col("block").isin(sorted(again))
        both = queue.where(chosen).groupBy("block").cogroup(inputs.where(chosen).groupBy("block"))
        newest |= dict.fromkeys(again, len(runs))
        runs.append(materialize(both.applyInPandas(lambda entries, reqs: replay_block(entries, reqs), _RESULT)))
        unfilled = current("request_id IS NOT NULL").select((F.col("block") + 1).alias("block"), "request_id", "open").where(F.col("block") < len(edges))
        passed = unfilled.join(known.drop("open"), "request_id").select(*asked.columns)
        found = unfilled.groupBy("block").agg(F.count("*"), F.bit_xor(F.xxhash64("request_id", "open"))).collect()
        before, marks = marks, {r[0]: tuple(r[1:]) for r in found}
        again = {b for b in before.keys() | marks.keys() if before.get(b) != marks.get(b)}
    return current("entry_id IS NOT NULL").select("entry_id", "first_poll", "cleared_by", "spared").unionByName(never)
