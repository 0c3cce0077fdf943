"""Atom-based audits and the latency search agree with plain-Python restatements at sf0.01."""

import base64
import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from sparklocale.plans import  export

from . import brute
from .compare import diff, normalize


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def atoms(data_dir):
    return brute.extract_atoms(data_dir)


def _cmp(got, want):
    got = sorted((tuple(normalize(v) for v in r) for r in got), key=repr)
    want = sorted((tuple(normalize(v) for v in r) for r in want), key=repr)
    missing, extra = diff(want, got)
    assert not missing and not extra, (missing, extra)


def test_export_volume(spark, data_dir, atoms):
    groups = defaultdict(list)
    for t, i, loc, f, p, v in atoms:
        groups[(t, loc)].append((i, v))
    want = [(t, loc, len({i for i, _ in g}), len(g), sum(len(v) for _, v in g), len({v for _, v in g})) for (t, loc), g in groups.items()]
    _cmp([tuple(r) for r in export.export_volume(spark, data_dir).collect()], want)


def test_empty_documents(spark, data_dir, atoms):
    has = {(t, i) for t, i, loc, *_ in atoms if loc == "en"}
    want = [(t, i) for (t, i, loc) in brute.latest(data_dir) if loc == "en" and (t, i) not in has]
    _cmp([tuple(r) for r in export.empty_documents(spark, data_dir).collect()], want)


def test_lookup_requested_resources(spark, data_dir):
    full = brute.full_export(data_dir)
    leaves = brute.spec_leaves(data_dir)
    latest = brute.latest(data_dir)
    want = []
    for req in brute.rows(data_dir, "api_requests"):
        if req["endpoint"] != "resource":
            continue
        key = (req["resource_type"], req["resource_id"], req["locale"] or "en")
        if key not in latest:
            want.append((req["request_id"], False, None, None))
            continue
        fields = brute.atoms_of(key[0], latest[key], leaves)
        label = None
        if not key[0].startswith("global:"):
            label = next((latest[key].get(f) for f in fields if f in ("title", "name")), None)
        want.append((req["request_id"], True, sum(1 for v in fields.values() if v), label))
    _cmp([tuple(r) for r in export.lookup_requested_resources(spark, data_dir).collect()], want)


def _cursor_time(raw):
    try:
        body = raw.rstrip("=")
        cur = json.loads(base64.urlsafe_b64decode(body + "=" * (-len(body) % 4)))
        if isinstance(cur, dict) and isinstance(cur.get("type"), str) and isinstance(cur.get("id"), str) and cur["type"] and cur["id"]:
            return dt.datetime.fromisoformat(cur["id"].replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None)
    except Exception:
        return None
    return None
