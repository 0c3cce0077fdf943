"""Import: translated items laid over copies of their source documents.

An item names a document, a source and a target locale and sends translated fields:
scalars as values, containers as pointer maps (an object or JSON text of one).  The
import validates each item, pairs it with its source row and its current target row
(exact locales, no fallback), rebuilds each sent container over the source value,
seeds required fields the item left out, drops unique values other documents hold,
checks declared length rules, records diffs and reports one outcome per item.

Items run as a set, not a loop.  Effects of order inside a batch become windows: the
first item to claim a unique value keeps it, and the last write to a field stands.
Every batch reads the documents as they were before the import.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ..functions.json_text import parse_json, whole_value
from ..functions.trees import MOST_GAPS, overlay_json
from ..sources.documents import Layout, documents, latest_rows
from ..spec import DEFAULT_LOCALE, Field, ResourceType, Spec, SpecError
from .export import item_data
from .extract import with_field_atoms
from .nested import overlay_nested

ITEM_KEYS = ["batch_id", "item_index"]
STRING_MAP = T.MapType(T.StringType(), T.StringType())

# Validation checks in the order they are applied; the first failure is the item's code.
VALIDATION_ORDER = (
    "not_an_object",
    "missing_type",
    "missing_target_locale",
    "missing_data",
    "unknown_type",
    "missing_id",
    "document_not_found",
    "no_known_fields",
)
# Codes of items that pass the first six checks (their type and id are usable).
LOOKUP_CODES = ("document_not_found", "no_known_fields")


# ---------------------------------------------------------------- parsing


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_number(kind: Column) -> Column:
    return kind.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$")


def variant_text(v: Column) -> Column:
    """A sent JSON value as text: strings verbatim, null stays null, other values as JSON."""
    kind = _kind(v)
    return F.when(kind == F.lit("STRING"), F.variant_get(v, "$", "string")).when(
        v.isNotNull() & (kind != F.lit("VOID")), F.to_json(v)
    )


def read_items(raw: DataFrame) -> DataFrame:
    """Typed items from raw bodies; one row per body even when it does not parse.

    Each body is parsed once, in its own projection, and every member is read from that
    parsed value; the data object is converted to a map once as well.
    """
    parsed = raw.select("batch_id", "item_index", "received_at", parse_json("body").alias("_v"))
    is_object = F.coalesce(_kind(F.col("_v")).startswith("OBJECT"), F.lit(False))
    members = parsed.select(
        "batch_id",
        "item_index",
        "received_at",
        is_object.alias("is_object"),
        *[
            F.when(is_object, F.try_variant_get(F.col("_v"), f"$.{k}", "variant")).alias(f"_{k}")
            for k in ("type", "id", "sourceLocale", "targetLocale", "data")
        ],
    )

    def string_member(name: str) -> Column:
        m = F.col(name)
        return F.when(_kind(m) == F.lit("STRING"), F.variant_get(m, "$", "string"))

    rid = F.col("_id")
    rid_text = F.when(_kind(rid) == F.lit("STRING"), F.variant_get(rid, "$", "string")).when(_is_number(_kind(rid)), F.to_json(rid))
    src = F.col("_sourceLocale")
    src_text = F.when(_kind(src) == F.lit("STRING"), F.variant_get(src, "$", "string")).when(
        F.col("is_object") & (src.isNull() | (_kind(src) == F.lit("VOID"))), F.lit(DEFAULT_LOCALE)
    )
    data = F.col("_data")
    inner = parse_json(F.when(_kind(data) == F.lit("STRING"), F.variant_get(data, "$", "string")))
    data_obj = F.when(_kind(data).startswith("OBJECT"), data).when(_kind(inner).startswith("OBJECT"), inner)
    typed = members.select(
        "batch_id",
        "item_index",
        "received_at",
        "is_object",
        string_member("_type").alias("resource_type"),
        rid_text.alias("resource_id"),
        src_text.alias("source_locale"),
        string_member("_targetLocale").alias("target_locale"),
        _kind(data).startswith("OBJECT").alias("_data_is_object"),
        F.from_json(F.to_json(data_obj), "map<string,variant>").alias("data"),
    )
    return typed.select(
        "batch_id",
        "item_index",
        "received_at",
        "is_object",
        "resource_type",
        "resource_id",
        "source_locale",
        "target_locale",
        F.when(F.col("_data_is_object"), F.size("data")).cast("int").alias("n_data_keys"),
        "data",
    )


# ---------------------------------------------------------------- validation


def _literal_map(pairs: dict[str, object]) -> Column:
    if not pairs:
        return F.create_map().cast("map<string,string>")
    args = []
    for k, val in pairs.items():
        args += [F.lit(k), F.array(*[F.lit(x) for x in val]) if isinstance(val, (list, tuple)) else F.lit(val)]
    return F.create_map(*args)


def known_fields(spec: Spec) -> Column:
    """Map from exposed type to the names of its fields with a localized leaf."""
    return _literal_map({t.name: [f.name for f in t.translatable_fields] for t in spec.exposed()})


def document_key(spec: Spec) -> Column:
    """The stored id an item names: the slug for singletons, else the sent id."""
    slug = F.when(F.col("resource_type").startswith("global:"), F.substring(F.col("resource_type"), 8, 1 << 20))
    return F.coalesce(slug, F.col("resource_id"))


def source_keys(spark: SparkSession, layout: Layout, spec: Spec, types: list[ResourceType], items: DataFrame | None = None) -> DataFrame:
    """Distinct ``(resource_type, resource_id, locale)`` of stored documents.

    With ``items``, only documents the items name are kept: the semi-join runs before
    the deduplication, so a batch of items never shuffles the whole document tables
    (the item side is small and is broadcast when its measured size allows).
    """
    frames = [documents(spark, layout, t, fields=[]).select("resource_type", "resource_id", "locale") for t in types]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    if items is not None:
        named = items.select("resource_type", document_key(spec).alias("resource_id")).where(F.col("resource_id").isNotNull()).distinct()
        out = out.join(named, ["resource_type", "resource_id"], "left_semi")
    return out.distinct()


def validate(items: DataFrame, spec: Spec, keys: DataFrame) -> DataFrame:
    """Adds ``error_code``: the first failing check, or null for a valid item."""
    exposed = [t.name for t in spec.exposed()]
    singletons = [t.name for t in spec.exposed_singletons()]
    fields = known_fields(spec)
    located = items.withColumn("_doc", document_key(spec))
    found = keys.select(
        F.col("resource_type").alias("_ktype"), F.col("resource_id").alias("_kid"), F.col("locale").alias("_kloc"), F.lit(True).alias("_found")
    )
    cond = (
        (F.col("resource_type") == F.col("_ktype"))
        & (F.col("_doc") == F.col("_kid"))
        & (F.col("source_locale") == F.col("_kloc"))
    )
    joined = located.join(found, cond, "left").drop("_ktype", "_kid", "_kloc")
    own = F.try_element_at(fields, F.col("resource_type"))
    any_known = F.exists(F.map_keys(F.col("data")), lambda k: F.array_contains(own, k))

    def empty(c: Column) -> Column:
        return c.isNull() | (c == F.lit(""))

    code = (
        F.when(~F.col("is_object"), F.lit("not_an_object"))
        .when(empty(F.col("resource_type")), F.lit("missing_type"))
        .when(empty(F.col("target_locale")), F.lit("missing_target_locale"))
        .when(F.col("data").isNull(), F.lit("missing_data"))
        .when(~F.col("resource_type").isin(*exposed), F.lit("unknown_type"))
        .when(~F.col("resource_type").isin(*singletons) & empty(F.col("resource_id")), F.lit("missing_id"))
        .when(F.col("_found").isNull(), F.lit("document_not_found"))
        .when(~F.coalesce(any_known, F.lit(False)), F.lit("no_known_fields"))
    )
    return joined.withColumn("error_code", code).withColumn("doc_id", F.col("_doc")).drop("_found", "_doc")


def sent_fields(items: DataFrame, spec: Spec) -> DataFrame:
    """One row per item and data key: ``field, sent`` (variant), ``accepted``."""
    own = F.try_element_at(known_fields(spec), F.col("resource_type"))
    rows = items.select(*ITEM_KEYS, "resource_type", "doc_id", "target_locale", F.explode("data").alias("field", "sent"))
    return rows.withColumn("accepted", F.coalesce(F.array_contains(own, F.col("field")), F.lit(False)))


def pointer_entries(sent: Column) -> Column:
    """A container's pointer map as ``map<string,string>``: string entries of an object or
    of JSON text of an object.  Null when the value is neither."""
    kind = _kind(sent)
    inner = parse_json(F.when(kind == F.lit("STRING"), F.variant_get(sent, "$", "string")))
    obj = F.when(kind.startswith("OBJECT"), sent).when(_kind(inner).startswith("OBJECT"), inner)
    entries = F.from_json(F.to_json(obj), "map<string,variant>")
    strings = F.map_filter(entries, lambda k, v: _kind(v) == F.lit("STRING"))
    return F.transform_values(strings, lambda k, v: F.variant_get(v, "$", "string"))


# ---------------------------------------------------------------- routing


def _leaf_regex(leaf, index: str = "[0-9]+", end: str = r"\z") -> str:
    rx = ""
    for step in leaf.steps:
        rx += "/" + (re.escape(step.name) if step.kind == "key" else index)
    if leaf.kind == "json":
        return rf"(?s)\A{rx}(/.*)?{end}" if rx else rf"(?s)\A.*{end}"
    return rf"\A{rx}{end}"


def route(fld: Field, pointer: Column) -> Column:
    """The leaf path that claims a sent pointer: deeper leaves first, then declaration
    order; scalar leaves need the exact shape (any digits for array steps, tags are not
    checked), tree leaves claim their pointer and everything below it."""
    leaves = sorted(fld.localized_leaves, key=lambda lf: -lf.depth)
    expr = None
    for leaf in leaves:
        cond = pointer.rlike(_leaf_regex(leaf))
        expr = F.when(cond, F.lit(leaf.path)) if expr is None else expr.when(cond, F.lit(leaf.path))
    return expr if expr is not None else F.lit(None).cast("string")


def leaf_shapes(fld: Field) -> list[tuple[str, int | None]]:
    """The patterns by which leaves claim pointers in Python, as in ``route`` but without leading
    zeros in indices, and the depth of trees."""
    leaves = sorted(fld.localized_leaves, key=lambda lf: -lf.depth)
    return [(_leaf_regex(lf, "(?:0|[1-9][0-9]*)", r"\Z"), lf.depth if lf.kind == "json" else None) for lf in leaves]


def routed_entries(fld: Field, entries: Column) -> Column:
    return F.map_filter(entries, lambda k, v: route(fld, k).isNotNull())


# ---------------------------------------------------------------- overlay of typed containers


def _cast_text(text: Column, dtype: T.DataType) -> Column:
    return text if isinstance(dtype, T.StringType) else text.try_cast(dtype)


def overlay_typed(fld: Field, source: Column, dtype: T.DataType, entries: Column) -> Column:
    """Source container with sent leaf values written at their pointers.

    Groups write ``/key``; arrays and blocks write ``/i/key`` into element ``i``, keeping
    the element's other keys, and a pointer past the end creates the element with only
    that leaf, unless that leaves a gap of over ``MOST_GAPS`` elements.  Unsent leaves keep
    the source text.
    """
    if fld.is_nested:
        return overlay_nested(fld, source, dtype, entries, leaf_shapes(fld))
    names = {lf.steps[-1].name for lf in fld.localized_leaves if lf.steps and lf.steps[-1].kind == "key"}
    if fld.field_kind == "group":
        if not isinstance(dtype, T.StructType):
            raise SpecError(f"{fld.name} is a group but not a struct")
        has_any = F.exists(F.map_keys(entries), lambda k: k.isin(*[f"/{n}" for n in names]))
        members = []
        for sf in dtype.fields:
            old = source.getField(sf.name)
            if sf.name in names:
                members.append(F.coalesce(_cast_text(F.try_element_at(entries, F.lit(f"/{sf.name}")), sf.dataType), old).alias(sf.name))
            else:
                members.append(old.alias(sf.name))
        return F.when(source.isNotNull() | F.coalesce(has_any, F.lit(False)), F.struct(*members))
    if not isinstance(dtype, T.ArrayType) or not isinstance(dtype.elementType, T.StructType):
        raise SpecError(f"{fld.name} is an array field but not an array of structs")
    elem = dtype.elementType
    indices = F.transform(F.map_keys(entries), lambda k: F.regexp_extract(k, r"^/([0-9]+)/", 1).try_cast("int"))
    size = F.greatest(F.coalesce(F.size(source), F.lit(0)), F.lit(0))
    top = F.greatest(size - 1, F.coalesce(F.array_max(F.filter(indices, lambda i: i <= size + MOST_GAPS)), F.lit(-1)))

    def element(i: Column) -> Column:
        old = F.get(source, i)
        prefix = F.concat(F.lit("/"), i.cast("string"), F.lit("/"))
        members = []
        touched = F.lit(False)
        for sf in elem.fields:
            prev = old.getField(sf.name)
            if sf.name in names:
                sent = F.try_element_at(entries, F.concat(prefix, F.lit(sf.name)))
                touched = touched | sent.isNotNull()
                members.append(F.coalesce(_cast_text(sent, sf.dataType), prev).alias(sf.name))
            else:
                members.append(prev.alias(sf.name))
        return F.when(old.isNotNull() | touched, F.struct(*members))

    rebuilt = F.transform(F.sequence(F.lit(0), top), element)
    return F.when(source.isNull() & (F.size(F.map_keys(entries)) == 0), source).otherwise(
        F.when(top >= 0, rebuilt).otherwise(source)
    )


# ---------------------------------------------------------------- per-type rebuild


def attach(items: DataFrame, docs: DataFrame, fields: list[str]) -> DataFrame:
    """Items beside their source row (``s_``) and current target row (``t_``), both the
    latest row in their exact locale, read without fallback."""
    keep = ["resource_id", "locale", "updated_at", *fields]
    src = docs.select(*[F.col(c).alias(f"s_{c}") for c in keep])
    tgt = docs.select(*[F.col(c).alias(f"t_{c}") for c in keep])
    joined = items.join(
        src, (F.col("doc_id") == F.col("s_resource_id")) & (F.col("source_locale") == F.col("s_locale")), "left"
    ).join(tgt, (F.col("doc_id") == F.col("t_resource_id")) & (F.col("target_locale") == F.col("t_locale")), "left")
    return joined


def _usable_entries(fld: Field) -> Column:
    """A container's sent pointer map, without pointers that no typed leaf claims; null if unusable."""
    entries = pointer_entries(F.try_element_at("data", F.lit(fld.name)))
    return entries if fld.is_tree else routed_entries(fld, entries)


def rebuild(joined: DataFrame, rtype: ResourceType, seed_containers: str = "always") -> DataFrame:
    """Adds per translatable field ``n_<f>`` (value written), ``a_<f>`` (action:
    ``translated``, ``seeded``, ``cloned`` or null) and, for trees, ``k_<f>`` (skipped pointers).

    ``seed_containers='if_null'`` seeds a container only when the target has none,
    keeping earlier translations of unsent containers.
    """
    # Pointer maps are parsed in a step of their own: the overlay looks into them for every leaf.
    containers = [f for f in rtype.translatable_fields if not (f.hook or f.is_scalar_field)]
    out = joined.withColumns({f"e_{f.name}": _usable_entries(f) for f in containers})
    schema = joined.schema
    for fld in rtype.translatable_fields:
        f = fld.name
        sent_present = F.map_contains_key(F.col("data"), F.lit(f))
        sent = F.try_element_at(F.col("data"), F.lit(f))
        source = F.col(f"s_{f}")
        target = F.col(f"t_{f}")
        dtype = schema[f"s_{f}"].dataType
        if fld.hook is not None:
            text = variant_text(sent)
            new_sent = F.when(text.isNotNull(), fld.hook.apply(source, text))
            can_seed = F.lit(fld.seed_required) & source.isNotNull() & target.isNull()
            skipped = F.lit(None).cast("array<string>")
            cloned = None
        elif fld.is_scalar_field:
            new_sent = _cast_text(variant_text(sent), dtype)
            can_seed = (
                F.lit(fld.seed_required) & source.isNotNull() & (target.isNull() | (target.cast("string") == F.lit("")))
            )
            skipped = F.lit(None).cast("array<string>")
            cloned = None
        else:
            entries = F.col(f"e_{f}")
            usable = entries.isNotNull()
            if fld.is_tree:
                # The overlay collapses references before writing; with no usable map it
                # writes nothing, so the same call also gives the cloned source.
                over = overlay_json(source, F.coalesce(entries, F.create_map().cast(STRING_MAP)))
                cloned = over["json"]
                new_over = over["json"]
                if fld.ships_whole:
                    whole = F.try_element_at(entries, F.lit(""))
                    new_over = F.when(whole.isNotNull(), whole_value(whole)).otherwise(new_over)
                skipped = F.when(usable, over["skipped"])
            else:
                new_over = overlay_typed(fld, source, dtype, F.coalesce(entries, F.create_map().cast(STRING_MAP)))
                if fld.is_nested:  # computed once, for both of its uses
                    out = out.withColumn(f"o_{f}", new_over)
                    new_over = F.col(f"o_{f}")
                cloned = new_over if fld.is_nested else source
                skipped = F.lit(None).cast("array<string>")
            new_sent = F.when(usable, new_over).otherwise(cloned)
            if seed_containers == "if_null":
                can_seed = F.lit(fld.seed_required) & source.isNotNull() & target.isNull()
            else:
                can_seed = F.lit(fld.seed_required) & source.isNotNull()
        seeded_value = cloned if cloned is not None else source
        action = F.when(sent_present, F.lit("translated") if fld.is_scalar_field or fld.hook else F.when(usable, F.lit("translated")).otherwise(F.lit("cloned"))).when(
            can_seed, F.lit("seeded")
        )
        value = F.when(sent_present, new_sent).when(can_seed, seeded_value)
        out = out.withColumn(f"a_{f}", action).withColumn(f"n_{f}", value)
        if fld.is_tree:
            out = out.withColumn(f"k_{f}", F.when(sent_present, skipped))
    return out.drop(*(f"{kind}_{fld.name}" for fld in containers for kind in "eo"))


def refreshed(docs: DataFrame, rtype: ResourceType, layout: Layout, source: str, target: str) -> DataFrame:
    """Current source documents with the translations that their target rows hold.

    Every document in ``source`` is imported into ``target``, sent what the export gives for its
    row there: new structure with the texts translated so far.  Columns are those of ``rebuild``;
    ``data`` is empty for documents without a target row.  ``docs`` holds one row per
    ``resource_id`` and ``locale``, with ``updated_at`` and the type's fields.
    """
    names = [f.name for f in rtype.translatable_fields]
    held = with_field_atoms(docs.where(F.col("locale") == F.lit(target)), rtype, layout)
    sent = held.select(F.col("resource_id").alias("doc_id"), item_data(rtype).alias("data"))
    rows = docs.where(F.col("locale") == F.lit(source))
    items = rows.select(F.col("resource_id").alias("doc_id"), F.lit(source).alias("source_locale"), F.lit(target).alias("target_locale"))
    items = items.join(sent, "doc_id", "left").withColumn("data", F.coalesce("data", F.create_map().cast("map<string,variant>")))
    return rebuild(attach(items, rows, names), rtype)


def updates_of_type(
    spark: SparkSession, layout: Layout, spec: Spec, rtype: ResourceType, valid: DataFrame, seed_containers: str = "always"
) -> DataFrame:
    """Valid items of one type beside their documents, with rebuilt field values."""
    names = [f.name for f in rtype.translatable_fields]
    items = valid.where(F.col("resource_type") == F.lit(rtype.name))
    wanted = items.select(F.col("doc_id").alias("resource_id")).distinct()
    docs = latest_rows(documents(spark, layout, rtype, fields=names).join(wanted, "resource_id", "left_semi"))
    return rebuild(attach(items, docs, names), rtype, seed_containers)


def field_updates(rtype: ResourceType, updated: DataFrame) -> DataFrame:
    """Narrow rows of the fields an item writes: ``field, action, kind, is_unique, value_text,
    previous_text`` plus the comparison of new and previous values."""
    entries = []
    for fld in rtype.translatable_fields:
        f = fld.name
        new, prev = F.col(f"n_{f}"), F.col(f"t_{f}")
        if fld.is_scalar_field:
            new_text, prev_text = new.cast("string"), prev.cast("string")
            same = new_text.eqNullSafe(prev_text)
        elif fld.is_tree and isinstance(updated.schema[f"n_{f}"].dataType, T.StringType):
            new_text, prev_text = new, prev
            same = F.to_json(parse_json(new)).eqNullSafe(F.to_json(parse_json(prev)))
        else:
            new_text = F.to_json(new, {"ignoreNullFields": "false"})
            prev_text = F.to_json(prev, {"ignoreNullFields": "false"})
            same = new.eqNullSafe(prev)
        entries.append(
            F.struct(
                F.lit(f).alias("field"),
                F.col(f"a_{f}").alias("action"),
                F.lit("scalar" if fld.is_scalar_field else "container").alias("kind"),
                F.lit(fld.is_unique and fld.is_scalar_field).alias("is_unique"),
                new_text.alias("value_text"),
                prev_text.alias("previous_text"),
                same.alias("unchanged"),
            )
        )
    rows = updated.select(*ITEM_KEYS, "resource_type", "doc_id", "target_locale", "received_at", F.inline(F.array(*entries)))
    return rows.where(F.col("action").isNotNull())
