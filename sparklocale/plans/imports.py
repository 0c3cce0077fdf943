"""Import jobs: from raw translation batches to updated documents and a report.

``prepared`` parses and validates items once; each query below picks the slice of the
import it reports on.  ``import_translations`` runs the whole import and writes the new
document snapshots, the diffs and the report.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ..functions.json_text import whole_value
from ..functions.trees import ATOMS, deflate_json, overlay_json, tree_atoms
from ..operators import imports as im
from ..operators.export import exposed_with_tables, union_all
from ..operators.extract import atom_column, atoms_rows, empty_atoms, with_field_atoms
from ..operators.hooks import apply_custom as apply_hook
from ..operators.nested import leaf_places
from ..session import materialize
from ..sources.documents import Layout, documents, latest_rows, read_spec, read_table
from ..spec import ResourceType, Spec


@dataclass
class Prepared:
    spark: SparkSession
    layout: Layout
    spec: Spec
    items: DataFrame  # every item with error_code (validation only)
    types: list[ResourceType]

    @property
    def valid(self) -> DataFrame:
        return self.items.where(F.col("error_code").isNull())

    @property
    def located(self) -> DataFrame:
        """Items that pass the first six checks: type and id are usable."""
        return self.items.where(F.col("error_code").isNull() | F.col("error_code").isin(*im.LOOKUP_CODES))


def prepared(spark: SparkSession, data_dir: str, items: DataFrame | None = None, written_dir: str | None = None) -> Prepared:
    """Parse and validate items once.  ``written_dir`` layers document rows written by
    earlier import micro-batches over the stored tables."""
    layout = Layout(data_dir, written_dir=written_dir)
    spec = read_spec(spark, layout)
    types = exposed_with_tables(spark, layout, spec)
    raw = items if items is not None else read_table(spark, layout, "import_items")
    parsed = materialize(im.read_items(raw))
    keys = im.source_keys(spark, layout, spec, types, parsed)
    return Prepared(spark, layout, spec, materialize(im.validate(parsed, spec, keys)), types)


# ---------------------------------------------------------------- parsing and validation


def read_import_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed items, one row per raw body, with its batch position."""
    raw = read_table(spark, Layout(data_dir), "import_items")
    return im.read_items(raw).drop("data", "received_at")


def validate_import_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's first validation error, or null when it is valid."""
    return prepared(spark, data_dir).items.select(*im.ITEM_KEYS, "error_code")


def quarantine_failed_items(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write items that fail validation, with their code, apart from the valid ones."""
    p = prepared(spark, data_dir)
    raw = read_table(spark, p.layout, "import_items")
    failed = p.items.where(F.col("error_code").isNotNull()).select(*im.ITEM_KEYS, "error_code")
    raw.join(failed, im.ITEM_KEYS).write.mode("errorifexists").parquet(out_path)


def accepted_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data keys of located items: accepted when they name a localized field of the type."""
    p = prepared(spark, data_dir)
    return im.sent_fields(p.located, p.spec).select(*im.ITEM_KEYS, "field", "accepted")


def _field_kinds(spec: Spec) -> Column:
    return im._literal_map(
        {f"{t.name}\u0000{f.name}": "scalar" if f.is_scalar_field else "container" for t in spec.exposed() for f in t.translatable_fields}
    )


def import_pointer_atoms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted field values of valid items as atoms: scalars as sent, pointer maps as
    their string entries."""
    p = prepared(spark, data_dir)
    sent = im.sent_fields(p.valid, p.spec).where("accepted")
    kind = F.try_element_at(_field_kinds(p.spec), F.concat_ws("\u0000", "resource_type", "field"))
    scalar = sent.where(kind == F.lit("scalar")).select(
        *im.ITEM_KEYS, "field", F.lit("").alias("pointer"), im.variant_text(F.col("sent")).alias("value")
    )
    container = sent.where(kind == F.lit("container")).select(
        *im.ITEM_KEYS, "field", F.explode(im.pointer_entries(F.col("sent"))).alias("pointer", "value")
    )
    return scalar.unionByName(container)


def route_import_atoms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The declared leaf that claims each sent container pointer (null: dropped)."""
    p = prepared(spark, data_dir)
    sent = im.sent_fields(p.valid, p.spec).where("accepted")
    rows = sent.select(*im.ITEM_KEYS, "resource_type", "field", F.explode(im.pointer_entries(F.col("sent"))).alias("pointer", "value"))
    leaf = None
    for t in p.spec.exposed():
        for f in t.translatable_fields:
            if f.is_scalar_field:
                continue
            cond = (F.col("resource_type") == F.lit(t.name)) & (F.col("field") == F.lit(f.name))
            leaf = F.when(cond, im.route(f, F.col("pointer"))) if leaf is None else leaf.when(cond, im.route(f, F.col("pointer")))
    return rows.select(*im.ITEM_KEYS, "field", "pointer", leaf.alias("leaf_path"))


def attach_import_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located items beside their source row and their current target row."""
    p = prepared(spark, data_dir)
    frames = []
    for t in p.types:
        items = p.located.where(F.col("resource_type") == F.lit(t.name))
        wanted = items.select(F.col("doc_id").alias("resource_id")).distinct()
        docs = latest_rows(documents(spark, p.layout, t, fields=[]).join(wanted, "resource_id", "left_semi"))
        joined = im.attach(items, docs, [])
        frames.append(
            joined.select(
                *im.ITEM_KEYS,
                F.col("s_resource_id").isNotNull().alias("has_source"),
                F.col("t_resource_id").isNotNull().alias("has_target"),
                F.col("s_updated_at").alias("source_updated_at"),
                F.col("t_updated_at").alias("target_updated_at"),
            )
        )
    return union_all(frames)


# ---------------------------------------------------------------- rebuild


def updates(p: Prepared, seed_containers: str = "always") -> dict[str, DataFrame]:
    """Per type: valid items with their documents and rebuilt values."""
    return {t.name: materialize(im.updates_of_type(p.spark, p.layout, p.spec, t, p.valid, seed_containers)) for t in p.types}


def seeded_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required fields an item left out that are filled from its source document."""
    p = prepared(spark, data_dir)
    frames = []
    for name, upd in updates(p).items():
        rows = im.field_updates(p.spec[name], upd).where(F.col("action") == F.lit("seeded"))
        frames.append(rows.select(*im.ITEM_KEYS, "field", "kind"))
    return union_all(frames)


def _post_updates(spark, data_dir):
    p = prepared(spark, data_dir)
    rtype = p.spec["posts"]
    return p, rtype, updates(p)["posts"]


def overlay_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilt blocks of posts items, re-read as atoms, marking values the item sent."""
    p, rtype, upd = _post_updates(spark, data_dir)
    fld = next(f for f in rtype.translatable_fields if f.field_kind == "blocks")
    name = fld.name
    sent = im.routed_entries(fld, F.coalesce(im.pointer_entries(F.try_element_at("data", F.lit(name))), F.create_map().cast(im.STRING_MAP)))
    rows = upd.where(F.col(f"a_{name}") == F.lit("translated")).withColumn("_sent", sent)
    rebuilt = rows.select(*im.ITEM_KEYS, "_sent", F.col(f"n_{name}").alias(name))
    with_atoms = with_field_atoms(rebuilt, rtype, p.layout, [fld])
    declared = atoms_rows(with_atoms, [fld], [*im.ITEM_KEYS, "_sent"]).select(
        *im.ITEM_KEYS, "pointer", "value", F.map_contains_key("_sent", F.col("pointer")).alias("from_item")
    )
    written = rebuilt.select(*im.ITEM_KEYS, F.explode("_sent").alias("pointer", "value"), F.lit(True).alias("from_item"))
    return declared.where(~F.col("from_item")).unionByName(written)


def _content_overlay(p: Prepared, upd: DataFrame, name: str) -> DataFrame:
    entries = im.pointer_entries(F.try_element_at("data", F.lit(name)))
    rows = upd.where(F.map_contains_key("data", F.lit(name)) & entries.isNotNull() & F.col(f"s_{name}").isNotNull())
    rows = rows.withColumn("_entries", entries).withColumn("_over", overlay_json(F.col(f"s_{name}"), F.col("_entries")))
    return rows.where(F.col("_over.json").isNotNull())


def overlay_richtext(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translated strings written into a copy of each source rich-text tree (references
    collapsed first); pointers to missing positions are skipped and counted."""
    p, rtype, upd = _post_updates(spark, data_dir)
    fld = next(f for f in rtype.translatable_fields if f.field_kind == "richText")
    rows = _content_overlay(p, upd, fld.name)
    return rows.select(
        *im.ITEM_KEYS,
        F.size("_over.skipped").cast("int").alias("n_skipped"),
        F.inline(F.coalesce(tree_atoms(F.col("_over.json"), fld.top_leaf.key_patterns), empty_atoms())),
    ).select(*im.ITEM_KEYS, "pointer", "value", "n_skipped")


def stale_pointers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sent rich-text pointers that no longer exist in the source tree."""
    p, rtype, upd = _post_updates(spark, data_dir)
    fld = next(f for f in rtype.translatable_fields if f.field_kind == "richText")
    rows = _content_overlay(p, upd, fld.name)
    return rows.select(*im.ITEM_KEYS, F.explode("_over.skipped").alias("pointer"))


def overlay_whole_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """A pattern-less JSON field replaced by the one atom sent at its own pointer."""
    p = prepared(spark, data_dir)
    rtype = p.spec["products"]
    fld = next(f for f in rtype.translatable_fields if f.is_tree)
    items = p.valid.where(F.col("resource_type") == F.lit(rtype.name))
    entries = im.pointer_entries(F.try_element_at("data", F.lit(fld.name)))
    rows = items.withColumn("_e", entries).where((F.size(F.map_keys("_e")) == 1) & F.map_contains_key("_e", F.lit("")))
    text = F.try_element_at("_e", F.lit(""))
    return rows.select(*im.ITEM_KEYS, whole_value(text).alias("new_specs"))


def build_from_atoms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse trees built from sent pointers where the source has no value for a tree field;
    returned as the built JSON and its atoms."""
    p, rtype, upd = _post_updates(spark, data_dir)
    fld = next(f for f in rtype.translatable_fields if f.field_kind == "richText")
    name = fld.name
    entries = im.pointer_entries(F.try_element_at("data", F.lit(name)))
    rows = upd.where(F.map_contains_key("data", F.lit(name)) & entries.isNotNull() & F.col(f"s_{name}").isNull())
    built = rows.select(*im.ITEM_KEYS, overlay_json(F.lit(None).cast("string"), entries)["json"].alias("tree"))
    return built.select(*im.ITEM_KEYS, "tree", F.inline_outer(tree_atoms(F.col("tree"), fld.top_leaf.key_patterns)))


def apply_custom(spark: SparkSession, data_dir: str, field: str = "title", hook=None) -> DataFrame:
    """The value a user's ``(source, translated) -> value`` hook writes for a top-level
    posts field.  The default hook keeps the source's trailing emoji or punctuation run."""
    p, rtype, upd = _post_updates(spark, data_dir)
    hook = hook or (lambda source, text: F.concat(text, F.regexp_extract(source, r"(\s*[^\w\s]+)$", 1)))
    sent = im.variant_text(F.try_element_at("data", F.lit(field)))
    rows = upd.where(F.map_contains_key("data", F.lit(field)) & sent.isNotNull())
    return rows.select(*im.ITEM_KEYS, F.col(f"s_{field}").alias("source"), sent.alias("translated"), apply_hook(rows, f"s_{field}", sent, hook).alias("value"))


# ---------------------------------------------------------------- uniqueness


def _unique_updates(p: Prepared, ups: dict[str, DataFrame]) -> DataFrame:
    """Unique top-level scalar values that collection items would write."""
    frames = []
    for t in p.types:
        if t.is_singleton:
            continue
        rows = im.field_updates(t, ups[t.name]).where("is_unique")
        frames.append(rows)
    out = union_all(frames)
    return out.where(F.col("value_text").isNotNull() & (F.col("value_text") != F.lit("")))


def _stored_unique(p: Prepared, claimed: DataFrame) -> DataFrame:
    """Stored unique values among the ``claimed`` ones (``resource_type, locale, field, value``).

    Only documents with such a value in any of their rows are shuffled to find their latest rows.
    """
    key = ["resource_type", "locale", "field", "value"]
    frames = []
    for t in p.types:
        uniq = [f for f in t.translatable_fields if f.is_unique and f.is_scalar_field]
        if t.is_singleton or not uniq:
            continue
        docs = documents(p.spark, p.layout, t, fields=[f.name for f in uniq])
        entries = F.array(*[F.struct(F.lit(f.name).alias("field"), F.col(f.name).cast("string").alias("value")) for f in uniq])
        values = lambda rows: rows.select("resource_type", "resource_id", "id_num", "locale", F.inline(entries)).join(claimed, key, "left_semi")
        holding = values(docs).select("resource_id").distinct()
        frames.append(values(latest_rows(docs.join(holding, "resource_id", "left_semi"))))
    return union_all(frames)


def _claims(uniq: DataFrame) -> DataFrame:
    """First claim per batch, type, locale, field and value: the document of the lowest
    item index keeps it.  Groups are bounded by the batch size."""
    group = Window.partitionBy("batch_id", "resource_type", "target_locale", "field", "value_text")
    winner = F.min_by("doc_id", "item_index").over(group)
    return uniq.withColumn("wins", F.col("doc_id") == winner)


def stored_holders(stored: DataFrame) -> DataFrame:
    """The two smallest ids holding each stored unique value: ``h1`` and ``h2``.

    Two of them are enough to name, for any document, the smallest *other* holder.
    Both are partial aggregates, so a value held by very many documents is reduced per
    task and becomes one row.
    """
    key = ["resource_type", "locale", "field", "value"]
    first = stored.groupBy(*key).agg(F.min("id_num").alias("h1"))
    second = stored.join(first, key).where(F.col("id_num") != F.col("h1")).groupBy(*key).agg(F.min("id_num").alias("h2"))
    return first.join(second, key, "left")


def collisions(p: Prepared, ups: dict[str, DataFrame]) -> DataFrame:
    """Unique fields of items that another document holds, stored or claimed earlier in
    the batch; ``holder_id`` names the smallest other stored holder."""
    uniq = _claims(_unique_updates(p, ups))
    claimed = uniq.select("resource_type", F.col("target_locale").alias("locale"), "field", F.col("value_text").alias("value")).distinct()
    holders = stored_holders(materialize(_stored_unique(p, materialize(claimed)))).withColumnsRenamed({"locale": "target_locale", "value": "value_text"})
    joined = uniq.join(holders, ["resource_type", "target_locale", "field", "value_text"], "left")
    other = F.when(F.col("h1").cast("string") != F.col("doc_id"), F.col("h1")).otherwise(F.col("h2"))
    collided = joined.withColumn("_holder", other).where(F.col("_holder").isNotNull() | ~F.col("wins"))
    return collided.select(
        *im.ITEM_KEYS, "resource_type", "doc_id", "target_locale", "field", F.col("value_text").alias("value"), "action",
        F.col("_holder").cast("string").alias("holder_id"),
    )


def unique_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique fields dropped from items because another document holds the value."""
    p = prepared(spark, data_dir)
    return collisions(p, updates(p)).select(*im.ITEM_KEYS, "field", "value", "holder_id")


def first_claim_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within a batch, whether each item keeps the unique values it claims."""
    p = prepared(spark, data_dir)
    return _claims(_unique_updates(p, updates(p))).select(*im.ITEM_KEYS, "field", "wins")


# ---------------------------------------------------------------- checks, diffs, report


_RULE = "array<struct<pointer:string,rule:string,actual:int>>"


def _leaf_rules(leaf):
    """Column function ``(value, pointer) -> array<struct<pointer, rule, actual>>`` of the
    declared rules of one scalar leaf.  Null and ``''`` are not length-checked."""

    def rules(value: Column, pointer: Column) -> Column:
        text = value.cast("string")
        length = F.char_length(text)
        present = text.isNotNull() & (text != F.lit(""))

        def failure(rule: str, actual: Column) -> Column:
            return F.struct(pointer.alias("pointer"), F.lit(rule).alias("rule"), actual.cast("int").alias("actual"))

        out = []
        if leaf.required:
            out.append(F.when(~present, failure("required", F.lit(None))))
        if leaf.min_length is not None:
            out.append(F.when(present & (length < leaf.min_length), failure("min_length", length)))
        if leaf.max_length is not None:
            out.append(F.when(present & (length > leaf.max_length), failure("max_length", length)))
        return F.filter(F.array(*out), lambda x: x.isNotNull())

    return rules


def rule_violations(t: ResourceType, upd: DataFrame, dropped: DataFrame) -> DataFrame | None:
    """Required and length failures of the values an item leaves in its update."""
    entries = []
    for fld in t.translatable_fields:
        n = F.col(f"n_{fld.name}")
        for leaf in fld.localized_leaves:
            if leaf.kind != "scalar" or not (leaf.required or leaf.min_length is not None or leaf.max_length is not None):
                continue
            rules = _leaf_rules(leaf)
            if leaf.path == "":
                found = rules(n, F.lit(""))
            elif len(leaf.steps) == 1 and leaf.steps[0].kind == "key":
                found = F.when(n.isNotNull(), rules(n.getField(leaf.steps[0].name), F.lit(leaf.path)))
            elif len(leaf.steps) == 2 and leaf.steps[1].kind == "key":
                per = _element_rules(leaf.steps[0], leaf.steps[1], rules)
                found = F.flatten(F.filter(F.transform(n, per), lambda y: y.isNotNull()))
            else:
                places = leaf_places(n, upd.schema[f"n_{fld.name}"].dataType, leaf.steps, Layout.tag_column)
                found = F.flatten(F.transform(places, lambda at: rules(at["value"], at["pointer"])))
            entries.append(_tag_field(found, fld.name))
    if not entries:
        return None
    actions = [F.col(f"a_{f.name}") for f in t.translatable_fields]
    rows = upd.select(*im.ITEM_KEYS, *actions, F.inline(F.flatten(F.array(*entries))))
    written = F.lit(False)
    for fld in t.translatable_fields:
        written = written | ((F.col("field") == F.lit(fld.name)) & F.col(f"a_{fld.name}").isNotNull())
    live = rows.where(written).join(dropped, [*im.ITEM_KEYS, "field"], "left_anti")
    return live.select(*im.ITEM_KEYS, "field", "pointer", "rule", "actual")


def _element_rules(step, key, rules):
    def per(x: Column, i: Column) -> Column:
        applies = F.lit(True) if step.kind == "each" else (x.getField("block_type") == F.lit(step.tag))
        return F.when(x.isNotNull() & applies, rules(x.getField(key.name), F.concat(F.lit("/"), i.cast("string"), F.lit("/" + key.name))))

    return per


def _tag_field(found: Column, name: str) -> Column:
    typed = F.coalesce(found, F.array().cast(_RULE))
    return F.transform(typed, lambda v: F.struct(F.lit(name).alias("field"), v["pointer"].alias("pointer"), v["rule"].alias("rule"), v["actual"].alias("actual")))


@dataclass
class Outcome:
    updates: dict[str, DataFrame]
    writes: DataFrame  # field rows kept after collisions, with item status
    collided: DataFrame
    violations: DataFrame
    diffs: DataFrame
    report: DataFrame


def run_import(p: Prepared, seed_containers: str = "always", write_all: bool = False) -> Outcome:
    """``write_all`` is for jobs that write every output: the field rows that all of them read
    are then computed once."""
    ups = updates(p, seed_containers)
    # Collisions scan every stored unique value and feed several outputs; both they and
    # the rule violations are small, so each is computed once and written.
    collided = materialize(collisions(p, ups))
    dropped = collided.select(*im.ITEM_KEYS, "field")
    viol = materialize(union_all([v for v in (rule_violations(t, ups[t.name], dropped) for t in p.types) if v is not None]))
    rows = union_all([im.field_updates(t, ups[t.name]) for t in p.types])
    replaced = (F.col("action") != F.lit("seeded")) & ~F.coalesce(F.col("unchanged"), F.lit(False))
    kept = rows.join(dropped, [*im.ITEM_KEYS, "field"], "left_anti").select(
        *im.ITEM_KEYS, "resource_type", "doc_id", "target_locale", "received_at", "field", F.when(replaced, F.col("previous_text")).alias("replaced_text")
    )
    if write_all:
        kept = materialize(kept)
    sent = im.sent_fields(p.valid, p.spec).where("accepted")
    per_item = sent.groupBy(*im.ITEM_KEYS).agg(F.count("*").alias("n_sent"))
    dropped_accepted = collided.where(F.col("action") != F.lit("seeded")).groupBy(*im.ITEM_KEYS).agg(F.count("*").alias("n_sent_dropped"))
    n_dropped = collided.groupBy(*im.ITEM_KEYS).agg(F.count("*").alias("n_dropped"))
    failing = viol.select(*im.ITEM_KEYS).distinct().withColumn("_violates", F.lit(True))
    status = (
        p.items.select(*im.ITEM_KEYS, "received_at", "error_code")
        .join(per_item, im.ITEM_KEYS, "left")
        .join(dropped_accepted, im.ITEM_KEYS, "left")
        .join(n_dropped, im.ITEM_KEYS, "left")
        .join(failing, im.ITEM_KEYS, "left")
    )
    n_sent = F.coalesce(F.col("n_sent"), F.lit(0))
    n_sent_dropped = F.coalesce(F.col("n_sent_dropped"), F.lit(0))
    code = (
        F.when(F.col("error_code").isNotNull(), F.col("error_code"))
        .when((n_sent > 0) & (n_sent_dropped >= n_sent), F.lit("all_fields_collided"))
        .when(F.col("_violates").isNotNull(), F.lit("constraint_failed"))
    )
    status = status.withColumn("final_code", code)
    ok = status.where(F.col("final_code").isNull()).select(*im.ITEM_KEYS)
    diffs = (
        kept.join(ok, im.ITEM_KEYS, "left_semi")
        .where(F.col("replaced_text").isNotNull())
        .select(*im.ITEM_KEYS, "field", F.col("replaced_text").alias("previous_value"))
    )
    n_diffs = diffs.groupBy(*im.ITEM_KEYS).agg(F.count("*").alias("n_diffs"))
    report = status.join(n_diffs, im.ITEM_KEYS, "left").select(
        *im.ITEM_KEYS,
        F.when(F.col("final_code").isNull(), F.lit("success")).otherwise(F.lit("error")).alias("status"),
        F.col("final_code").alias("error_code"),
        F.when(F.col("final_code").isNull(), n_sent - n_sent_dropped).cast("int").alias("n_accepted"),
        F.coalesce(F.col("n_dropped"), F.lit(0)).cast("int").alias("n_dropped"),
        F.coalesce(F.col("n_diffs"), F.lit(0)).cast("int").alias("n_diffs"),
        "received_at",
    )
    writes = kept.join(ok, im.ITEM_KEYS, "left_semi")
    return Outcome(ups, writes, collided, viol, diffs, report)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared required and length rules that item updates break."""
    return run_import(prepared(spark, data_dir)).violations


def translation_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous target values of the fields successful items change."""
    return run_import(prepared(spark, data_dir)).diffs


def import_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One outcome per import item."""
    return run_import(prepared(spark, data_dir)).report.drop("received_at")


def import_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, items that succeeded and that failed with each code."""
    report = run_import(prepared(spark, data_dir)).report
    return report.groupBy("batch_id", "error_code").agg(F.count("*").alias("n_items"), F.first("received_at").alias("received_at"))


def last_write_per_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, document, target locale and field: the last item writing it."""
    out = run_import(prepared(spark, data_dir))
    return out.writes.groupBy("batch_id", "resource_type", F.col("doc_id").alias("resource_id"), "target_locale", "field").agg(
        F.max("item_index").alias("item_index"), F.count("*").cast("int").alias("n_writers")
    )


# ---------------------------------------------------------------- writing documents


def upsert_locale(p: Prepared, out: Outcome, rtype: ResourceType, fields: list[str] | None = None) -> DataFrame:
    """Target-locale rows of one type after the import, for documents any item touched.

    Batches apply in ``received_at`` then ``batch_id`` order and the last write to each
    field stands.  Unwritten fields keep the target row's value; a new row copies the
    source row's non-localized columns.
    """
    names = fields or [f.name for f in rtype.translatable_fields]
    upd = out.updates[rtype.name]
    writes = out.writes.where((F.col("resource_type") == F.lit(rtype.name)) & F.col("field").isin(*names))
    # The last writer per field is a max_by aggregate, reduced per task before the
    # shuffle, so a document written by many batches is no hot group.
    last = writes.groupBy("doc_id", "target_locale", "field").agg(
        F.max_by(F.struct(*im.ITEM_KEYS), F.struct("received_at", "batch_id", "item_index")).alias("_last")
    ).select("_last.batch_id", "_last.item_index", "doc_id", "target_locale", "field")
    values = upd.select(*im.ITEM_KEYS, *[F.col(f"n_{n}") for n in names])
    picked = last.join(values, im.ITEM_KEYS)
    merged = picked.groupBy("doc_id", "target_locale").agg(
        *[F.first(F.when(F.col("field") == F.lit(n), F.col(f"n_{n}")), ignorenulls=True).alias(f"_v_{n}") for n in names],
        *[F.bool_or(F.col("field") == F.lit(n)).alias(f"_w_{n}") for n in names],
    )
    touched = merged.select(F.col("doc_id").alias("resource_id")).distinct()
    docs = latest_rows(documents(p.spark, p.layout, rtype).join(touched, "resource_id", "left_semi"))
    target = docs.alias("t")
    joined = merged.join(
        target, (F.col("doc_id") == F.col("t.resource_id")) & (F.col("target_locale") == F.col("t.locale")), "left"
    )
    cols = [F.col("doc_id").alias("resource_id"), F.col("target_locale").alias("locale")]
    cols += [F.when(F.col(f"_w_{n}"), F.col(f"_v_{n}")).otherwise(F.col(f"t.{n}")).alias(n) for n in names]
    return joined.select(*cols)


def merge_scalar_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts target-locale rows after translated top-level scalars are upserted."""
    p = prepared(spark, data_dir)
    rtype = p.spec["posts"]
    scalars = [f.name for f in rtype.translatable_fields if f.is_scalar_field]
    out = run_import(p)
    rows = upsert_locale(p, out, rtype, scalars)
    return rows.select(F.col("resource_id").cast("long").alias("post_id"), "locale", *scalars)


def import_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole import's report; see ``write_import`` for the job that also writes."""
    return import_report(spark, data_dir)


def write_import(spark: SparkSession, data_dir: str, out_dir: str, seed_containers: str = "always") -> dict[str, str]:
    """Run the import and write new snapshots of each touched type, the diffs, the report
    and the import's own change events (origin ``import``, so capture skips them)."""
    p = prepared(spark, data_dir)
    out = run_import(p, seed_containers, write_all=True)
    paths = {}
    for t in p.types:
        rows = upsert_locale(p, out, t)
        paths[t.name] = f"{out_dir}/documents/{t.name.replace(':', '_')}"
        rows.write.mode("errorifexists").parquet(paths[t.name])
    out.report.write.mode("errorifexists").parquet(f"{out_dir}/report")
    out.diffs.write.mode("errorifexists").parquet(f"{out_dir}/diffs")
    events = out.writes.select(
        "resource_type",
        F.col("doc_id").alias("resource_id"),
        F.col("target_locale").alias("locale"),
        F.lit("update").alias("operation"),
        F.lit("import").alias("origin"),
        F.col("received_at").alias("changed_at"),
    ).distinct()
    events.write.mode("errorifexists").parquet(f"{out_dir}/changes")
    paths.update(report=f"{out_dir}/report", diffs=f"{out_dir}/diffs", changes=f"{out_dir}/changes")
    return paths


# ---------------------------------------------------------------- bases of a target write


def clone_containers(spark: SparkSession, data_dir: str, locale: str = "en") -> DataFrame:
    """Source containers copied as the base of a target-locale write, read back as atoms.

    Scalars are never cloned.  Rich text is copied with embedded related documents
    collapsed to their ids, so their texts (an upload's ``alt``) leave the copy.
    """
    layout = Layout(data_dir)
    spec = read_spec(spark, layout)
    rtype = spec["posts"]
    containers = [f for f in rtype.translatable_fields if f.is_container]
    docs = latest_rows(documents(spark, layout, rtype, fields=[f.name for f in containers])).where(F.col("locale") == F.lit(locale))
    copied = docs.withColumns({f.name: deflate_json(F.col(f.name))["json"] for f in containers if f.is_tree})
    rows = atoms_rows(with_field_atoms(copied, rtype, layout, containers), containers, ["id_num"])
    return rows.select(F.col("id_num").alias("post_id"), "field", "pointer", "value")


def deflate_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedded related document of posts collapsed to its id: the typed upload
    column, and each position inside rich text."""
    layout = Layout(data_dir)
    raw = read_table(spark, layout, "posts")
    keys = [F.col("post_id"), F.col("locale"), F.col("updated_at")]
    upload = raw.where(F.col("hero_image.id").isNotNull()).select(
        *keys, F.lit("/hero_image").alias("pointer"), F.col("hero_image.id").cast("long").alias("ref_id")
    )
    inner = raw.where(F.col("content").isNotNull()).select(*keys, F.inline(F.coalesce(deflate_json(F.col("content"))["refs"], F.array().cast("array<struct<pointer:string,ref_id:string>>"))))
    inner = inner.select(*keys, "pointer", F.col("ref_id").try_cast("long").alias("ref_id"))
    return upload.unionByName(inner).distinct()
