"""Extraction: translatable strings of documents as atoms addressed by JSON Pointer.

For each translatable field the builder produces one Column of type
``array<struct<pointer, value>>`` computed from that row alone.  Typed containers
(structs, arrays, tagged blocks) use native ``transform``/``filter`` lambdas and stay in
the JVM.  Only rich-text and JSON trees go through the Arrow walker.  Turning the arrays
into rows is a single ``inline``, so extraction is one scan and needs no shuffle.

Position rules:

* a top-level scalar is kept when not null, ``''`` included, numbers as text;
* a nested scalar leaf is kept when neither null nor ``''``;
* a tree gives every string under a key that matches its key patterns, ``''`` included;
* a JSON field without key patterns is one atom, unless it is JSON null or empty text;
* a field with a user function is the text that the function returns, unless empty.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.json_text import parse_json, whole_text
from ..functions.trees import ATOMS, escape_segment, js_number_text, tree_atoms
from ..sources.documents import Layout
from ..spec import Field, Leaf, ResourceType, SpecError, Step
from .nested import child_type, inner_tree_atoms


_EMPTY: dict[int, Column] = {}


def empty_atoms() -> Column:
    """An empty atom array.  Built once per SparkContext: casting to a Python-described
    type sends the type to the JVM each time, which dominates plan building."""
    from pyspark import SparkContext

    key = id(SparkContext._active_spark_context)
    col = _EMPTY.get(key)
    if col is None:
        col = _EMPTY[key] = F.array().cast(ATOMS)
    return col


def _atom(pointer: Column, value: Column) -> Column:
    return F.struct(pointer.alias("pointer"), value.alias("value"))


def scalar_text(c: Column, dtype: T.DataType) -> Column:
    """A value as the text a translator receives."""
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        return js_number_text(c.cast("double"))
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    if isinstance(dtype, (T.StructType, T.ArrayType, T.MapType)):
        return F.to_json(c)
    return c.cast("string")


def _leaf_atoms(base: Column, dtype: T.DataType, steps: tuple[Step, ...], prefix: Column, leaf: Leaf, tag: str) -> Column:
    """``array<struct<pointer, value>>`` of one leaf below ``base`` (never null)."""
    if not steps:
        text = scalar_text(base, dtype)
        keep = base.isNotNull() & (text != F.lit(""))
        return F.when(keep, F.array(_atom(prefix, text))).otherwise(empty_atoms())
    step, rest = steps[0], steps[1:]
    child = child_type(dtype, step)
    if step.kind == "key":
        sub = F.concat(prefix, F.lit("/" + escape_segment(step.name)))
        return F.when(base.isNull(), empty_atoms()).otherwise(_leaf_atoms(base.getField(step.name), child, rest, sub, leaf, tag))

    def per_element(x: Column, i: Column) -> Column:
        inner = _leaf_atoms(x, child, rest, F.concat(prefix, F.lit("/"), i.cast("string")), leaf, tag)
        if step.kind == "tagged":
            if not isinstance(child, T.StructType) or tag not in child.names:
                raise SpecError(f"blocks have no {tag!r} column")
            return F.when(x.getField(tag) == F.lit(step.tag), inner).otherwise(empty_atoms())
        return inner

    return F.coalesce(F.flatten(F.transform(base, per_element)), empty_atoms())


def _single_atom(text: Column) -> Column:
    return F.when(text != F.lit(""), F.array(_atom(F.lit(""), text))).otherwise(empty_atoms())


def field_atoms(df: DataFrame, fld: Field, layout: Layout, schema: T.StructType | None = None) -> Column:
    """Atoms of one field of each row.  For a tree field the array is null when the
    value is not valid JSON, so callers can tell unreadable trees from empty ones."""
    schema = schema if schema is not None else df.schema
    if fld.name not in schema.names:
        raise SpecError(f"{fld.resource_type}.{fld.name} is declared but has no column")
    dtype = schema[fld.name].dataType
    if fld.extracts_text:
        return _single_atom(F.when(F.col(fld.name).isNotNull(), fld.hook.extract(F.col(fld.name))).cast("string"))
    if fld.ships_whole and isinstance(dtype, T.StringType):
        is_null = F.schema_of_variant(parse_json(F.col(fld.name))).eqNullSafe(F.lit("VOID"))
        return _single_atom(F.when(~is_null, whole_text(F.col(fld.name))))
    trees = [lf for lf in fld.localized_leaves if lf.kind == "json" and lf.steps]
    if trees:
        plain = replace(fld, leaves=tuple(lf for lf in fld.leaves if lf not in trees))
        return F.concat(field_atoms(df, plain, layout, schema), inner_tree_atoms(F.col(fld.name), trees, layout.tag_column))
    leaves = fld.localized_leaves
    if leaves and all(lf.steps and lf.steps[0].kind in ("each", "tagged") for lf in leaves):
        return _array_field_atoms(F.col(fld.name), dtype, leaves, layout.tag_column)
    parts = []
    for leaf in leaves:
        if leaf.path == "" and leaf.kind == "scalar":
            text = scalar_text(F.col(fld.name), dtype)
            parts.append(F.when(F.col(fld.name).isNotNull(), F.array(_atom(F.lit(""), text))).otherwise(empty_atoms()))
        elif leaf.path == "" and leaf.kind == "json":
            if not isinstance(dtype, T.StringType):
                raise SpecError(f"{fld.name}: trees are stored as JSON text")
            return tree_atoms(F.col(fld.name), leaf.key_patterns)
        else:
            parts.append(_leaf_atoms(F.col(fld.name), dtype, leaf.steps, F.lit(""), leaf, layout.tag_column))
    if not parts:
        return empty_atoms()
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def _array_field_atoms(col: Column, dtype: T.DataType, leaves: tuple[Leaf, ...], tag: str) -> Column:
    """Atoms of an array or blocks field: one pass over the elements, each element
    giving the atoms of every leaf declared for it (all leaves for ``/*``, leaves whose
    tag equals the element's tag for ``/*[tag]``), with the element's own index."""
    child = child_type(dtype, leaves[0].steps[0])
    if any(lf.steps[0].kind == "tagged" for lf in leaves) and (not isinstance(child, T.StructType) or tag not in child.names):
        raise SpecError(f"blocks have no {tag!r} column")

    def per_element(x: Column, i: Column) -> Column:
        prefix = F.concat(F.lit("/"), i.cast("string"))
        parts = []
        for leaf in leaves:
            inner = _leaf_atoms(x, child, leaf.steps[1:], prefix, leaf, tag)
            if leaf.steps[0].kind == "tagged":
                inner = F.when(x.getField(tag) == F.lit(leaf.steps[0].tag), inner).otherwise(empty_atoms())
            parts.append(inner)
        return parts[0] if len(parts) == 1 else F.concat(*parts)

    return F.coalesce(F.flatten(F.transform(col, per_element)), empty_atoms())


def atom_column(name: str) -> str:
    return f"_atoms_{name}"


def with_field_atoms(df: DataFrame, rtype: ResourceType, layout: Layout, fields: list[Field] | None = None) -> DataFrame:
    """Adds ``_atoms_<field>`` for each translatable field (or the given ones)."""
    chosen = fields if fields is not None else list(rtype.translatable_fields)
    schema = df.schema
    return df.withColumns({atom_column(f.name): field_atoms(df, f, layout, schema) for f in chosen})


def atoms_rows(df: DataFrame, fields: list[Field], keep: list[str]) -> DataFrame:
    """One row per atom: ``keep`` columns, then ``field, pointer, value``."""

    def named(name: str):
        return lambda a: F.struct(F.lit(name).alias("field"), a["pointer"].alias("pointer"), a["value"].alias("value"))

    tagged = [F.transform(F.coalesce(F.col(atom_column(f.name)), empty_atoms()), named(f.name)) for f in fields]
    if not tagged:
        tagged = [F.array().cast("array<struct<field:string,pointer:string,value:string>>")]
    allatoms = tagged[0] if len(tagged) == 1 else F.concat(*tagged)
    return df.select(*keep, F.inline(allatoms))
