"""Polls and confirms replayed in blocks, against a loop over requests and a list as queue."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from sparklocale.operators.sessions import replay_sessions

ENTRY = "entry_id long, resource_type string, resource_id string, updated_at timestamp"
REQUEST = "request_id long, requested_at timestamp, limit int, cursor_at timestamp"


def expected(entries, requests):
    queue = sorted((e for e in entries if e[3]), key=lambda e: (e[3], e[1], e[2], e[0]))
    out = {e[0]: [None, None, False] for e in entries}
    for request, at, limit, time in sorted(requests, key=lambda r: (r[1], r[0])):
        here = [e for e in queue if e[3] <= at and out[e[0]][1] is None]
        if limit:
            for e in [e for e in here if time is None or e[3] > time][:limit]:
                out[e[0]][0] = out[e[0]][0] or request
        elif time:
            for e in (e for e in here if e[3] <= time):
                out[e[0]][1 if out[e[0]][0] else 2] = request if out[e[0]][0] else True
    return sorted((i, *r) for i, r in out.items())


@pytest.mark.parametrize("block_size", [7, 1000])
def test_blocks_match_a_loop(spark, block_size):
    pick, day = random.Random(3), datetime(2026, 1, 1, tzinfo=timezone.utc)
    time = lambda: day + timedelta(hours=pick.randrange(40))  # few different times, so that pages end inside them
    entries = [(n, pick.choice("ab"), str(pick.randrange(9)), time() if n else None) for n in range(60)]
    requests = [(n, time(), pick.choice([None, 2, 5, 9]), pick.choice([None, time()])) for n in range(1, 80)]
    got = replay_sessions(spark.createDataFrame(entries, ENTRY), spark.createDataFrame(requests, REQUEST), block_size)
    rows = sorted(tuple(r) for r in got.collect())
    assert rows == expected(entries, requests)
    assert any(r[3] and r[2] for r in rows) and not all(r[3] for r in rows)


def test_empty_tables(spark):
    some = spark.createDataFrame([(1, "a", "1", datetime(2026, 1, 1))], ENTRY)
    none = spark.createDataFrame([], REQUEST)
    assert replay_sessions(some.limit(0), none).count() == 0
    assert [tuple(r) for r in replay_sessions(some, none).collect()] == [(1, None, None, False)]
