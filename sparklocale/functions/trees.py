"""Rich-text and JSON trees: the only values whose depth is not known from the schema.

Trees are stored as JSON text.  Three small per-value helpers run inside Arrow-batched
pandas UDFs, one parse per tree:

* ``walk``     strings whose key path matches the key patterns, with their JSON Pointers
* ``overlay``  write strings at pointers that exist in a copy of the tree
* ``deflate``  collapse embedded related documents to their ids

Everything else (routing, joins, grouping, packing) stays in Spark expressions.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator
from enum import Enum
from functools import lru_cache

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

import sparklocale

# The UDFs below carry this package's code with them, so Python workers can run them
# without the package being installed where they run.
cloudpickle.register_pickle_by_value(sparklocale)

ATOM = T.StructType([T.StructField("pointer", T.StringType()), T.StructField("value", T.StringType())])
ATOMS = T.ArrayType(ATOM)
_SURROGATE = re.compile(r"[\ud800-\udfff]")


# ---------------------------------------------------------------- pointers


def escape_segment(key: str) -> str:
    """RFC 6901 escape: ``~`` becomes ``~0``, then ``/`` becomes ``~1``."""
    return key.replace("~", "~0").replace("/", "~1")


def unescape_segment(seg: str) -> str:
    return seg.replace("~1", "/").replace("~0", "~")


def split_pointer(pointer: str) -> list[str] | None:
    """Segments of a pointer, unescaped; ``None`` when it is not a pointer."""
    if pointer == "":
        return []
    if not pointer.startswith("/"):
        return None
    return [unescape_segment(s) for s in pointer[1:].split("/")]


def escape_segment_col(c: Column) -> Column:
    return F.replace(F.replace(c, F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1"))


# ---------------------------------------------------------------- key patterns


def pattern_regex(patterns: tuple[str, ...]) -> str:
    """Regex over an escaped key path ``/k1/k2`` equal to the key-pattern rules.

    A pattern is split on ``.`` with empty parts dropped.  A single plain key means
    that key at any depth.  ``*`` is exactly one key and ``**`` any number of keys; the
    whole path must match and patterns are ORed.
    """
    alts = []
    for pattern in patterns:
        parts = [p for p in pattern.split(".") if p]
        if len(parts) == 1 and parts[0] not in ("*", "**"):
            parts = ["**", parts[0]]
        if not parts:
            continue
        rx = ""
        for p in parts:
            if p == "*":
                rx += "/[^/]*"
            elif p == "**":
                rx += "(?:/[^/]*)*"
            else:
                rx += "/" + re.escape(escape_segment(p))
        alts.append(rx)
    if not alts:
        return r"(?!)"
    return r"\A(?:" + "|".join(alts) + r")\Z"


_MATCHERS: dict[tuple[str, ...], object] = {}


def _matcher(patterns: tuple[str, ...]):
    """Compiled matcher for a pattern list, kept per worker process.  A plain dict
    rather than ``lru_cache``: the cache travels with the UDF by value."""
    m = _MATCHERS.get(patterns)
    if m is None:
        rx = re.compile(pattern_regex(patterns))
        m = _MATCHERS[patterns] = lambda key_path: key_path != "" and rx.match(key_path) is not None
    return m


# ---------------------------------------------------------------- parsing


def _reject_constant(name):
    raise ValueError(f"{name} is not JSON")


def parse(text):
    """Parse JSON text strictly (no NaN or Infinity); ``(ok, value)``."""
    if text is None:
        return False, None
    sys.set_int_max_str_digits(0)  # JSON sets no limit to a number's digits
    try:
        return True, json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError, TypeError):
        return False, None


def _clean(s: str) -> str:
    if _SURROGATE.search(s):
        return _SURROGATE.sub("�", s)
    return s


def dumps(value) -> str:
    return _clean(json.dumps(value, ensure_ascii=False, separators=(",", ":")))


def is_valid_json(text) -> bool:
    return parse(text)[0]


#: Characters of text, each row counted as 1,000 more, whose trees and results are held at a time.
MOST_HELD = 1 << 20


def portions(texts: pd.Series) -> Iterator[slice]:
    """Runs of rows to work on in turn.  Results leave the worker after each, so its memory
    follows the size of single texts, not the number of rows that arrive together."""
    start = held = 0
    for end, text in enumerate(texts, 1):
        held += 1000 + len(text or "")
        if held >= MOST_HELD or end == len(texts):
            yield slice(start, end)
            start, held = end, 0


# ---------------------------------------------------------------- walk


def walk(value, patterns: tuple[str, ...], prefix: str = "") -> list[tuple[str, str]]:
    """``(pointer, string)`` for every string whose key path matches ``patterns``.

    Array indices are part of the pointer but not of the key path, so each string
    element of an array under a matching key is its own atom.
    """
    matches = _matcher(patterns)
    out = []
    stack = [(value, prefix, "")]
    while stack:
        node, ptr, kp = stack.pop()
        if isinstance(node, str):
            if matches(kp):
                out.append((ptr, _clean(node)))
        elif isinstance(node, list):
            for i in range(len(node) - 1, -1, -1):
                stack.append((node[i], f"{ptr}/{i}", kp))
        elif isinstance(node, dict):
            for k, v in reversed(list(node.items())):
                e = escape_segment(k)
                stack.append((v, f"{ptr}/{e}", f"{kp}/{e}"))
    return out


def walk_text(text, patterns: tuple[str, ...]):
    """Atoms of JSON text; ``None`` when the text is null or not valid JSON."""
    ok, value = parse(text)
    if not ok:
        return None
    return [{"pointer": p, "value": v} for p, v in walk(value, patterns)]


@lru_cache(maxsize=64)
def tree_atoms_udf(patterns: tuple[str, ...]):
    """pandas UDF: JSON text -> ``array<struct<pointer, value>>`` (null if unparseable)."""

    @F.pandas_udf(ATOMS)
    def tree_atoms(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            for rows in portions(texts):
                yield pd.Series([walk_text(t, patterns) for t in texts.iloc[rows]], dtype=object)

    return tree_atoms


def tree_atoms(text: Column, patterns: tuple[str, ...]) -> Column:
    return tree_atoms_udf(tuple(patterns))(text)


@F.pandas_udf(T.BooleanType())
def json_valid(texts: pd.Series) -> pd.Series:
    """Whether each text parses as one complete JSON value (strict, as browsers parse)."""
    return pd.Series([None if t is None else is_valid_json(t) for t in texts], dtype=object)


# ---------------------------------------------------------------- overlay


_INDEX = re.compile(r"0|[1-9][0-9]*")


def copied(tree):
    """A copy of the containers of a tree, however deep it is."""
    top = [tree]
    todo = [top]
    while todo:
        holder = todo.pop()
        for key, value in enumerate(holder) if isinstance(holder, list) else list(holder.items()):
            if isinstance(value, (dict, list)):
                holder[key] = value.copy()
                todo.append(holder[key])
    return top[0]


def slot(node, segment: str) -> str | int | None:
    """The key or index at which ``node`` holds a pointer segment; ``None`` if it doesn't."""
    if isinstance(node, dict):
        return segment if segment in node else None
    if isinstance(node, list) and _INDEX.fullmatch(segment) and len(segment) < 19 and int(segment) < len(node):
        return int(segment)
    return None


def overlay(tree, entries: dict[str, str]) -> tuple[object, list[str]]:
    """Copy of ``tree`` with each string written where its pointer exists.

    Pointers to missing keys or indices are skipped and returned, so a tree that drifted
    since export keeps its shape.
    """
    out, skipped = copied(tree), []
    for pointer, text in sorted(entries.items()):
        node, holder, key = out, None, None
        for segment in split_pointer(pointer) or ():
            holder, key = node, slot(node, segment)
            if key is None:
                break
            node = holder[key]
        if key is None:
            skipped.append(pointer)
        else:
            holder[key] = text
    return out, skipped


#: Nulls that fill the gaps of one sparse tree's arrays, at most.
MOST_GAPS = 1_000_000


def sparse_tree(entries: dict[str, str], gaps: int = MOST_GAPS) -> tuple[object, list[str]]:
    """A tree holding only the given pointers, and the pointers that it can't hold.

    A level whose segments are all numbers becomes an array, with nulls in its gaps.
    Indices that would need more than ``gaps`` nulls are skipped and their pointers
    returned, so no sender decides how much memory a tree takes.
    """
    pointers = {p: parts for p in sorted(entries) if (parts := split_pointer(p))}
    if not pointers:
        return entries.get(""), []
    top: dict = {"": {}}
    levels = [(top, "")]
    for pointer, parts in pointers.items():
        holder, key = top, ""
        for part in parts:
            if not isinstance(holder[key], dict):
                holder[key] = {}
                levels.append((holder, key))
            holder, key = holder[key], part
            if key not in holder:
                holder[key] = None
        holder[key] = entries[pointer]
    # Inner levels were met after the ones around them, so arrays are made inside out.
    cut = False
    for holder, key in reversed(levels):
        level = holder[key]
        if all(map(_INDEX.fullmatch, level)):
            places = sorted((int(k) if len(k) < 19 else 10**18, k) for k in level)
            while places and places[-1][0] + 1 - len(places) > gaps:
                places.pop()
                cut = True
            holder[key] = [None] * (places[-1][0] + 1 if places else 0)
            gaps -= len(holder[key]) - len(places)
            for i, k in places:
                holder[key][i] = level[k]
    if not cut:
        return top[""], []
    skipped = []
    for pointer, parts in pointers.items():
        node = top[""]
        for part in parts:
            at = slot(node, part)
            if at is None:
                skipped.append(pointer)
                break
            node = node[at]
    return (top[""] if len(skipped) < len(pointers) else None), skipped


def build_sparse(entries: dict[str, str]):
    """The tree of ``sparse_tree`` alone."""
    return sparse_tree(entries)[0]


OVERLAY = T.StructType(
    [
        T.StructField("json", T.StringType()),
        T.StructField("skipped", T.ArrayType(T.StringType())),
    ]
)


def overlay_text(text: str | None, entries: dict[str, str]) -> tuple[str | None, list[str]]:
    """JSON text with strings written at their pointers, and the pointers skipped.

    The text is ``None`` when the source isn't JSON, or null with nothing to build from.
    """
    if text is None:
        tree, skipped = sparse_tree(entries)
        return (dumps(tree) if len(skipped) < len(entries) else None), skipped
    ok, tree = parse(text)
    if not ok:
        return None, sorted(entries)
    new, skipped = overlay(deflate(tree)[0], entries)
    return dumps(new), skipped


@F.pandas_udf(OVERLAY)
def overlay_json(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """(source JSON text, pointer map) -> overlaid JSON text and skipped pointers.

    References in the source are collapsed first, as an import writes ids, not
    embedded documents.  A null source builds a sparse tree from the pointers.
    """
    for texts, maps in batches:
        for rows in portions(texts):
            done = [overlay_text(text, dict(entries) if entries is not None else {}) for text, entries in zip(texts.iloc[rows], maps.iloc[rows])]
            yield pd.DataFrame({"json": [text for text, _ in done], "skipped": [skipped for _, skipped in done]})


# ---------------------------------------------------------------- deflate


_DOCUMENT_KEYS = ("createdAt", "updatedAt", "filename", "mimeType")
_BLOCK_KEYS = ("id", "blockType", "blockName")


class Place(Enum):
    """What may become of a value, by where it stands."""

    FIXED = "searched, never collapsed"
    PLAIN = "collapsed if it is a document and not a tree node"
    RELATED = "collapsed if it is a document"


def places(node, root: bool) -> list[tuple[tuple, object, Place]]:
    """The values below ``node`` to look at: path, value and place."""
    if isinstance(node, list):
        return [((i,), value, Place.FIXED if root else Place.PLAIN) for i, value in enumerate(node)]
    if node.get("type") == "block" and isinstance(node.get("fields"), dict):
        children = node.get("children")
        found = [(("children", i), value, Place.FIXED) for i, value in enumerate(children)] if isinstance(children, list) else []
        return found + [(("fields", k), value, Place.PLAIN) for k, value in node["fields"].items() if k not in _BLOCK_KEYS]
    found = [((k,), value, Place.PLAIN) for k, value in node.items()]
    if isinstance(node.get("relationTo"), str) and "value" in node:
        found = [x for x in found if x[0] != ("value",)]
        related = node["value"]
        if isinstance(related, list):  # its other elements aren't searched
            found += [(("value", i), value, Place.RELATED) for i, value in enumerate(related) if collapses(value, Place.RELATED)]
        else:
            found.append((("value",), related, Place.RELATED))
    return found


def collapses(value, place: Place) -> bool:
    """Whether a value is an embedded document that its place lets collapse."""
    if place is Place.FIXED or not isinstance(value, dict) or not any(k in value for k in _DOCUMENT_KEYS):
        return False
    if isinstance(value.get("id"), bool) or not isinstance(value.get("id"), (str, int, float)):
        return False
    return place is Place.RELATED or not (isinstance(value.get("type"), str) or "children" in value or "version" in value)


def deflate(tree) -> tuple[object, list[tuple[str, object]]]:
    """Collapse embedded related documents to their ids.

    An embedded document has a string or numeric ``id`` and a time stamp or file key.  It
    collapses unless it looks like a tree node; as a relation's ``value``, or an element of
    it, it collapses regardless.  Of a block node only the children and the block's own
    fields are searched.  The root, the elements of a root array and the children of a
    block stay, but are searched.  Returns the new tree and ``(pointer, id)`` for each
    collapsed position.
    """
    out, refs = copied(tree), []
    todo = [(out, "", True)] if isinstance(out, (dict, list)) else []
    while todo:
        node, pointer, root = todo.pop()
        for path, value, place in places(node, root):
            if not isinstance(value, (dict, list)):
                continue
            here = pointer + "".join(f"/{escape_segment(str(k))}" for k in path)
            if collapses(value, place):
                holder = node if len(path) == 1 else node[path[0]]
                holder[path[-1]] = value["id"]
                refs.append((here, value["id"]))
            else:
                todo.append((value, here, False))
    return out, refs


REF = T.StructType([T.StructField("pointer", T.StringType()), T.StructField("ref_id", T.StringType())])
DEFLATED = T.StructType(
    [T.StructField("json", T.StringType()), T.StructField("refs", T.ArrayType(REF))]
)


def _id_text(v) -> str:
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    return str(v)


def deflate_text(text: str | None) -> tuple[str | None, list[dict] | None]:
    ok, tree = parse(text)
    if not ok:
        return None, None
    new, refs = deflate(tree)
    return dumps(new), [{"pointer": p, "ref_id": _id_text(i)} for p, i in refs]


@F.pandas_udf(DEFLATED)
def deflate_json(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """JSON text -> collapsed JSON text and the collapsed positions (null if unparseable)."""
    for texts in batches:
        for rows in portions(texts):
            done = [deflate_text(text) for text in texts.iloc[rows]]
            yield pd.DataFrame({"json": [text for text, _ in done], "refs": [refs for _, refs in done]})


def js_number_text(c: Column) -> Column:
    """Numbers as text the way JavaScript prints them: whole values without a fraction."""
    return F.when(c.isNull(), None).when(
        c == F.floor(c), F.format_string("%d", c.cast("long"))
    ).otherwise(c.cast("string"))
