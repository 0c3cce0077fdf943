"""Rich-text overlay and stale pointers against an independent pointer resolver at sf0.01."""

import json
import re

import pytest

from sparklocale.functions.trees import deflate
from sparklocale.plans import imports

from . import brute
from .compare import diff, normalize
from .test_import_brute import _data_object, brute_codes, brute_items


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def _write(tree, pointer, value):
    """Write at an existing key or index; False when the position does not exist."""
    if pointer == "":
        return False
    segs = [s.replace("~1", "/").replace("~0", "~") for s in pointer[1:].split("/")]
    node = tree
    for i, seg in enumerate(segs):
        last = i == len(segs) - 1
        if isinstance(node, list):
            if not re.fullmatch(r"0|[1-9][0-9]*", seg) or int(seg) >= len(node):
                return False
            if last:
                node[int(seg)] = value
                return True
            node = node[int(seg)]
        elif isinstance(node, dict):
            if seg not in node:
                return False
            if last:
                node[seg] = value
                return True
            node = node[seg]
        else:
            return False
    return False


def test_overlay_richtext_and_stale_pointers(spark, data_dir):
    latest = brute.latest(data_dir)
    codes = brute_codes(data_dir)
    want_atoms, want_stale = [], []
    for it in brute_items(data_dir):
        key = (it["batch_id"], it["item_index"])
        if codes[key] is not None or it["resource_type"] != "posts" or "content" not in it["data"]:
            continue
        entries = _data_object(it["data"]["content"])
        src = latest.get(("posts", it["resource_id"], it["source_locale"]))
        if entries is None or src is None or src["content"] is None:
            continue
        try:
            tree = json.loads(src["content"])
        except ValueError:
            continue
        tree = deflate(tree)[0]
        skipped = []
        for p in sorted(entries):
            if isinstance(entries[p], str) and not _write(tree, p, entries[p]):
                skipped.append(p)
        want_stale += [(*key, p) for p in skipped]
        want_atoms += [(*key, p, v, len(skipped)) for p, v in brute.walk(tree, brute.DEFAULT_KEYS)]
    got_atoms = [tuple(r) for r in imports.overlay_richtext(spark, data_dir).collect()]
    got_stale = [tuple(r) for r in imports.stale_pointers(spark, data_dir).collect()]
    for got, want in ((got_atoms, want_atoms), (got_stale, want_stale)):
        missing, extra = diff(sorted((tuple(normalize(x) for x in r) for r in want), key=repr), sorted((tuple(normalize(x) for x in r) for r in got), key=repr))
        assert not missing and not extra, (missing, extra)
