"""Translatable leaves at any depth of typed containers, rich-text and JSON trees among them.

A container such as ``sections: array<struct<card: struct<link: ...>, body: string>>`` may
declare the leaves ``/*/card/link/label`` and ``/*/body``.  Python functions can't run inside
Spark's array functions, so one call handles all trees of a container, and what it writes is
put back by position.  Containers without trees are read without Python.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.trees import ATOMS, MOST_GAPS, escape_segment, overlay_text, sparse_tree, walk_text
from ..spec import Field, Leaf, SpecError, Step

_PLACES = "array<struct<pointer:string,value:string>>"


def child_type(dtype: T.DataType, step: Step) -> T.DataType:
    if step.kind == "key":
        if not isinstance(dtype, T.StructType) or step.name not in dtype.names:
            raise SpecError(f"leaf step {step.name!r} has no struct field")
        return dtype[step.name].dataType
    if not isinstance(dtype, T.ArrayType):
        raise SpecError("array step over a non-array column")
    return dtype.elementType


def leaf_places(value: Column, dtype: T.DataType, steps: tuple[Step, ...], tag: str | None = None, pointer: Column | None = None) -> Column:
    """Where a leaf stands in ``value``: ``array<struct<pointer, value>>``, null leaves included.

    ``tag`` names the column that tagged steps compare; without it they take every element.
    """
    pointer = F.lit("") if pointer is None else pointer
    if not steps:
        return F.array(F.struct(pointer.alias("pointer"), value.cast("string").alias("value")))
    step, rest, none = steps[0], steps[1:], F.array().cast(_PLACES)
    child = child_type(dtype, step)
    if step.kind == "key":
        below = F.concat(pointer, F.lit("/" + escape_segment(step.name)))
        return F.when(value.isNull(), none).otherwise(leaf_places(value.getField(step.name), child, rest, tag, below))

    def element(x: Column, i: Column) -> Column:
        found = leaf_places(x, child, rest, tag, F.concat(pointer, F.lit("/"), i.cast("string")))
        if step.kind == "tagged" and tag is not None:
            return F.when(x.getField(tag) == F.lit(step.tag), found).otherwise(none)
        return found

    return F.coalesce(F.flatten(F.transform(value, element)), none)


def leaves_in(value, steps: tuple[Step, ...], tag: str | None = None, at: str = "") -> Iterator[tuple[str, object]]:
    """``leaf_places`` of a value inside a Python worker."""
    if not steps:
        yield at, value
    elif value is None:
        return
    elif steps[0].kind == "key":
        yield from leaves_in(value[steps[0].name], steps[1:], tag, f"{at}/{escape_segment(steps[0].name)}")
    else:
        for i, x in enumerate(value):
            if steps[0].kind == "each" or tag is None or (x is not None and x[tag] == steps[0].tag):
                yield from leaves_in(x, steps[1:], tag, f"{at}/{i}")


# ---------------------------------------------------------------- extraction


def inner_tree_atoms(value: Column, leaves: list[Leaf], tag: str) -> Column:
    """Atoms of the trees inside a typed container."""

    @F.pandas_udf(ATOMS)
    def tree_atoms(containers: pd.Series) -> pd.Series:
        return pd.Series(
            [
                [
                    {"pointer": at + atom["pointer"], "value": atom["value"]}
                    for leaf in leaves
                    for at, text in leaves_in(container[0], leaf.steps, tag)
                    for atom in walk_text(text, leaf.key_patterns) or ()
                ]
                for container in containers
            ],
            dtype=object,
        )

    return tree_atoms(F.array(value))


# ---------------------------------------------------------------- overlay


def leaf_type(dtype: T.DataType, paths: list[tuple[Step, ...]]) -> T.DataType:
    """The part of a type that holds leaves, with every leaf as text."""
    if not all(paths):
        return T.StringType()
    if paths[0][0].kind != "key":
        return T.ArrayType(leaf_type(child_type(dtype, paths[0][0]), [p[1:] for p in paths]))
    below: dict[str, list[tuple[Step, ...]]] = {}
    for path in paths:
        below.setdefault(path[0].name, []).append(path[1:])
    return T.StructType([T.StructField(k, leaf_type(child_type(dtype, Step("key", k)), rest)) for k, rest in below.items()])


def written_leaves(trees: dict[str, str | None], entries: dict[str, str], shapes: list[tuple[str, int | None]], room: int):
    """The leaves that an import writes, nested as in their container; ``None`` if there are none.

    ``trees`` are the source's trees by pointer.  ``shapes`` holds each leaf's pattern and, for
    trees, the number of segments in front of it.  Arrays may hold ``room`` untouched elements.
    """
    new: dict[str, str] = {}
    below: dict[str, dict[str, str]] = {at: {} for at in trees}
    for pointer, text in entries.items():
        for pattern, depth in shapes:
            if re.match(pattern, pointer):
                if depth is None:
                    new[pointer] = text
                else:
                    at = "/".join(pointer.split("/", depth + 1)[: depth + 1])
                    below.setdefault(at, {})[pointer[len(at) :]] = text
                break
    for at, sent in below.items():
        tree, _ = overlay_text(trees.get(at), sent)
        if tree is not None:
            new[at] = tree
    return sparse_tree(new, room)[0] if new else None


def merged(source: Column, dtype: T.DataType, new: Column, ntype: T.DataType) -> Column:
    """``source`` with the leaves that ``new`` holds; everything else as it is."""
    if isinstance(ntype, T.StringType):
        return F.coalesce(new if isinstance(dtype, T.StringType) else new.try_cast(dtype), source)
    if isinstance(ntype, T.ArrayType):
        old = F.coalesce(source, F.array().cast(dtype))
        each = F.zip_with(old, new, lambda x, y: merged(x, dtype.elementType, y, ntype.elementType))
        return F.when(new.isNull(), source).otherwise(each)
    members = []
    for f in dtype.fields:
        value = source.getField(f.name)
        if f.name in ntype.names:
            value = merged(value, f.dataType, new.getField(f.name), ntype[f.name].dataType)
        members.append(value.alias(f.name))
    return F.when(source.isNotNull() | new.isNotNull(), F.struct(*members))


def overlay_nested(fld: Field, source: Column, dtype: T.DataType, entries: Column, shapes: list[tuple[str, int | None]]) -> Column:
    """Source container with sent strings written at their pointers.

    Trees are written as top-level ones are: embedded documents collapse to their ids, pointers
    to missing positions are skipped, a null tree is built from its strings, an unreadable one
    stays.  Scalar leaves take what was sent.  The work follows the leaves of the source and
    the strings sent, whatever their indices.
    """
    leaves = fld.localized_leaves
    ntype = leaf_type(dtype, [lf.steps for lf in leaves])

    def write(container, strings: dict[str, str]):
        places = [(at, value, leaf.kind) for leaf in leaves for at, value in leaves_in(container, leaf.steps)]
        trees = {at: text for at, text, kind in places if kind == "json"}
        return written_leaves(trees, strings, shapes, MOST_GAPS + len(places))

    @F.pandas_udf(T.ArrayType(ntype))
    def written(containers: pd.Series, sent: pd.Series) -> pd.Series:
        return pd.Series([[write(container[0], dict(strings))] for container, strings in zip(containers, sent)], dtype=object)

    # The call stands once in the plan, as the only element of an array.
    new = written(F.array(source), entries)
    return F.get(F.transform(new, lambda x: merged(source, dtype, x, ntype)), F.lit(0))
