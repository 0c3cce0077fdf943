"""A plain-Python restatement of extraction over whole tables, for checking the jobs.

It reads the Parquet files with pyarrow and walks every document row by row, with its
own recursive pattern matcher, independent of the library's expressions and walker.
"""

from __future__ import annotations

import json
from collections import defaultdict

import pyarrow.parquet as pq

DEFAULT_KEYS = ("text", "url", "alt")


def rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def esc(k: str) -> str:
    return k.replace("~", "~0").replace("/", "~1")


def glob_match(parts: list[str], keys: list[str]) -> bool:
    if not parts:
        return not keys
    head, rest = parts[0], parts[1:]
    if head == "**":
        return any(glob_match(rest, keys[i:]) for i in range(len(keys) + 1))
    if not keys:
        return False
    return (head == "*" or head == keys[0]) and glob_match(rest, keys[1:])


def matches(patterns, keys: list[str]) -> bool:
    if not keys:
        return False
    for p in patterns:
        parts = [x for x in p.split(".") if x]
        if len(parts) == 1 and parts[0] not in ("*", "**"):
            parts = ["**", parts[0]]
        if parts and glob_match(parts, keys):
            return True
    return False


def walk(node, patterns, ptr="", keys=()):
    if isinstance(node, str):
        if matches(patterns, list(keys)):
            yield ptr, node
    elif isinstance(node, list):
        for i, x in enumerate(node):
            yield from walk(x, patterns, f"{ptr}/{i}", keys)
    elif isinstance(node, dict):
        for k, v in node.items():
            yield from walk(v, patterns, f"{ptr}/{esc(k)}", keys + (k,))


def tree_atoms(text, patterns):
    if text is None:
        return []
    try:
        value = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (ValueError, RecursionError):
        return []
    return list(walk(value, patterns))


def spec_leaves(data_dir: str):
    """{type: {field: [(leaf_path, leaf_kind, keys, position)]}} of exposed types with a localized leaf."""
    specs = rows(data_dir, "field_specs")
    exposed = defaultdict(bool)
    localized = defaultdict(bool)
    for r in specs:
        exposed[r["resource_type"]] |= r["exposed"]
        localized[r["resource_type"]] |= r["localized"] and r["leaf_kind"] != "none"
    out = defaultdict(dict)
    seen = set()
    for r in specs:
        t = r["resource_type"]
        if not (exposed[t] and localized[t]) or not r["localized"] or r["leaf_kind"] == "none":
            continue
        k = (t, r["field_name"], r["leaf_path"])
        if k in seen:
            continue
        seen.add(k)
        out[t].setdefault(r["field_name"], []).append((r["leaf_path"], r["leaf_kind"], r["translatable_keys"], r["position"]))
    return out


def leaf_atoms(value, path: str):
    """Atoms of one typed leaf path below a container value."""
    steps = [s for s in path.split("/")[1:]]

    def go(node, steps, ptr):
        if node is None:
            return
        if not steps:
            if node != "":
                yield ptr, node if isinstance(node, str) else str(node)
            return
        s, rest = steps[0], steps[1:]
        if s == "*" or s.startswith("*["):
            tag = s[2:-1] if s.startswith("*[") else None
            for i, el in enumerate(node):
                if tag is not None and (el is None or el.get("block_type") != tag):
                    continue
                yield from go(el, rest, f"{ptr}/{i}")
        else:
            yield from go(node.get(s), rest, f"{ptr}/{s}")

    yield from go(value, steps, "")


def documents(data_dir: str):
    """(type, id, locale, updated_at, row) of every stored row of the exposed types."""
    leaves = spec_leaves(data_dir)
    for t in leaves:
        if t.startswith("global:"):
            slug = t[len("global:"):]
            for r in rows(data_dir, "site_globals"):
                if r["global_slug"] == slug:
                    yield t, slug, r["locale"], r["updated_at"], r
        else:
            for r in rows(data_dir, t):
                idc = next(iter(r))
                yield t, str(r[idc]), r["locale"], r["updated_at"], r


def latest(data_dir: str):
    best = {}
    for t, i, loc, at, r in documents(data_dir):
        k = (t, i, loc)
        if k not in best or (at is not None and (best[k][0] is None or at > best[k][0])):
            best[k] = (at, r)
    return {k: v[1] for k, v in best.items()}


def atoms_of(t: str, r: dict, leaves) -> dict[str, list[tuple[str, str]]]:
    out = {}
    for field, fl in sorted(leaves[t].items(), key=lambda kv: kv[1][0][3]):
        found = []
        for path, kind, keys, _ in fl:
            v = r.get(field)
            if path == "" and kind == "scalar":
                if v is not None:
                    found.append(("", v if isinstance(v, str) else str(v)))
            elif path == "" and kind == "json":
                found.extend(tree_atoms(v, tuple(keys) if keys else DEFAULT_KEYS))
            else:
                found.extend(leaf_atoms(v, path))
        out[field] = found
    return out


def extract_atoms(data_dir: str):
    leaves = spec_leaves(data_dir)
    out = []
    for (t, i, loc), r in latest(data_dir).items():
        for field, found in atoms_of(t, r, leaves).items():
            for p, v in found:
                out.append((t, i, loc, field, p, v))
    return out


def full_export(data_dir: str, locale: str = "en"):
    leaves = spec_leaves(data_dir)
    kinds = {(r["resource_type"], r["field_name"]): r for r in rows(data_dir, "field_specs")}
    out = []
    for (t, i, loc), r in latest(data_dir).items():
        if loc != locale:
            continue
        fields = atoms_of(t, r, leaves)
        label = None
        if not t.startswith("global:"):
            for f in fields:
                if f in ("title", "name") and leaves[t][f][0][0] == "" and leaves[t][f][0][1] == "scalar":
                    label = r.get(f)
                    break
        for f, found in fields.items():
            if not found:
                continue
            spec = kinds[(t, f)]
            container = spec["field_kind"] in ("group", "array", "blocks", "richText", "json")
            value = json.dumps(dict(found), sort_keys=True) if container else found[0][1]
            ctype = spec["content_type"] or ("JSON" if container else None)
            out.append((t, i, f, value, label, ctype))
    return out
