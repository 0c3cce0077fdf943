"""Export jobs over a folder of document tables.

Each function takes a session and the folder holding the tables and returns a
DataFrame; nothing is collected.  Parameters have the defaults the sync API uses.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.json_text import whole_text
from ..functions.trees import tree_atoms
from ..operators import export as ex
from ..operators.extract import atom_column, atoms_rows, empty_atoms, with_field_atoms
from ..sources.documents import Layout, documents, latest_rows, read_spec, read_table
from ..spec import CONTAINER_KINDS, DEFAULT_LOCALE, SINGLETON_PREFIX, display_label


def setup(spark: SparkSession, data_dir: str):
    layout = Layout(data_dir)
    return layout, read_spec(spark, layout)


def _posts(spark, layout, spec):
    return spec["posts"], documents(spark, layout, spec["posts"])


# ---------------------------------------------------------------- atoms


def extract_atoms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every translatable string of every exposed document row, by field and pointer."""
    layout, spec = setup(spark, data_dir)
    return ex.extract_atoms(spark, layout, spec).select(*ex.ATOM_COLUMNS)


def _post_atoms(spark, data_dir, field_names: list[str]) -> DataFrame:
    layout, spec = setup(spark, data_dir)
    rtype, docs = _posts(spark, layout, spec)
    fields = [f for f in rtype.translatable_fields if f.name in field_names]
    docs = with_field_atoms(docs, rtype, layout, fields)
    rows = atoms_rows(docs, fields, ["id_num", "locale", "updated_at"])
    return rows.select(F.col("id_num").alias("post_id"), "locale", "updated_at", "field", "pointer", "value").distinct()


def scalar_atoms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level localized scalars of posts: null skipped, ``''`` and blanks kept."""
    layout, spec = setup(spark, data_dir)
    names = [f.name for f in spec["posts"].translatable_fields if f.is_scalar_field]
    return _post_atoms(spark, data_dir, names)


def group_atoms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Localized keys of group fields; non-localized siblings stay out."""
    layout, spec = setup(spark, data_dir)
    names = [f.name for f in spec["posts"].translatable_fields if f.field_kind == "group"]
    return _post_atoms(spark, data_dir, names)


def block_atoms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaves of block elements whose tag declares them, with each element's own index."""
    layout, spec = setup(spark, data_dir)
    names = [f.name for f in spec["posts"].translatable_fields if f.field_kind == "blocks"]
    rtype, docs = _posts(spark, layout, spec)
    fields = [rtype.field(n) for n in names]
    docs = with_field_atoms(docs, rtype, layout, fields)
    rows = atoms_rows(docs, fields, ["id_num", "locale", "updated_at", *names])
    index = F.regexp_extract("pointer", r"^/([0-9]+)/", 1).cast("int")
    tag = F.coalesce(*[F.when(F.col("field") == n, F.get(F.col(n), index)[layout.tag_column]) for n in names])
    return rows.select(
        F.col("id_num").alias("post_id"), "locale", "updated_at", "pointer", tag.alias("block_type"), "value"
    ).distinct()


def richtext_atoms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strings under the rich-text keys of each posts tree, by escaped JSON Pointer."""
    layout, spec = setup(spark, data_dir)
    names = [f.name for f in spec["posts"].translatable_fields if f.field_kind == "richText"]
    return _post_atoms(spark, data_dir, names).drop("field")


def invalid_tree_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of posts rows whose rich text is present but not valid JSON."""
    layout, spec = setup(spark, data_dir)
    rtype, docs = _posts(spark, layout, spec)
    trees = [f for f in rtype.translatable_fields if f.is_tree]
    docs = with_field_atoms(docs, rtype, layout, trees)
    bad = F.lit(False)
    for f in trees:
        bad = bad | (F.col(f.name).isNotNull() & F.col(atom_column(f.name)).isNull())
    return docs.agg(F.count_if(bad).alias("invalid_rows"))


def _product_tree_atoms(spark, data_dir, patterns_of: Callable) -> DataFrame:
    layout, spec = setup(spark, data_dir)
    rtype = spec["products"]
    docs = documents(spark, layout, rtype)
    trees = [f for f in rtype.translatable_fields if f.is_tree]
    frames = []
    for f in trees:
        atoms = patterns_of(f)
        frames.append(
            docs.select(F.col("id_num").alias("product_id"), "locale", F.inline(F.coalesce(atoms, empty_atoms())))
        )
    return ex.union_all(frames)


def pattern_atoms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strings of JSON fields whose key path matches the declared key patterns."""
    return _product_tree_atoms(spark, data_dir, lambda f: tree_atoms(F.col(f.name), f.top_leaf.key_patterns))


def whole_json(c: Column) -> Column:
    """A JSON leaf without key patterns as one atom: a JSON string is shipped as its text,
    any other JSON value as its JSON, and unparseable text unchanged."""
    return F.when(c.isNotNull(), F.array(F.struct(F.lit("").alias("pointer"), whole_text(c).alias("value"))))


def whole_json_atoms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products' JSON field shipped whole, as one atom at its own pointer."""
    return _product_tree_atoms(spark, data_dir, lambda f: whole_json(F.col(f.name)))


def array_atoms(spark: SparkSession, data_dir: str) -> DataFrame:
    """One atom per array element and localized leaf, addressed by element index."""
    layout, spec = setup(spark, data_dir)
    rtype = spec["products"]
    fields = [f for f in rtype.translatable_fields if f.field_kind == "array"]
    docs = with_field_atoms(documents(spark, layout, rtype), rtype, layout, fields)
    rows = atoms_rows(docs, fields, ["id_num", "locale"])
    return rows.select(F.col("id_num").alias("product_id"), "locale", "field", "pointer", "value")


def pointer_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pointer map per post, exact locale and container field; empty maps omitted."""
    layout, spec = setup(spark, data_dir)
    rtype = spec["posts"]
    containers = [f for f in rtype.translatable_fields if f.is_container]
    docs = with_field_atoms(latest_rows(documents(spark, layout, rtype)), rtype, layout, containers)
    entries = [
        F.struct(
            F.lit(f.name).alias("field"),
            F.to_json(F.map_from_entries(F.array_sort(F.coalesce(F.col(atom_column(f.name)), empty_atoms())))).alias("map_json"),
            F.size(F.coalesce(F.col(atom_column(f.name)), empty_atoms())).alias("n_atoms"),
        )
        for f in containers
    ]
    rows = docs.select(F.col("id_num").alias("post_id"), "locale", F.inline(F.array(*entries)))
    return rows.where(F.col("n_atoms") > 0).withColumn("n_atoms", F.col("n_atoms").cast("int"))


def custom_extract(
    spark: SparkSession,
    data_dir: str,
    field: str = "meta_description",
    hook: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Extraction of one top-level posts field replaced by a user's value-to-text hook.

    A null value skips the hook and an empty result emits nothing.  The default hook
    collapses runs of white space, as a team might before sending text out.
    """
    from ..operators.hooks import extract_custom

    layout, spec = setup(spark, data_dir)
    rtype, docs = _posts(spark, layout, spec)
    hook = hook or (lambda c: F.trim(F.regexp_replace(c, r"\s+", " ")))
    return extract_custom(latest_rows(docs), rtype, field, hook).select(
        F.col("id_num").alias("post_id"), "locale", "field", "pointer", "value"
    )


# ---------------------------------------------------------------- documents


def scan_locale(spark: SparkSession, data_dir: str, locale: str = DEFAULT_LOCALE) -> DataFrame:
    """Posts in one locale (exact match), the latest row per post."""
    layout, spec = setup(spark, data_dir)
    docs = documents(spark, layout, spec["posts"], fields=["title"]).where(F.col("locale") == F.lit(locale))
    return latest_rows(docs).select(F.col("id_num").alias("post_id"), "locale", "title", "updated_at")


def localized_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts projected to the fields that hold translatable content, in field order."""
    layout, spec = setup(spark, data_dir)
    rtype = spec["posts"]
    raw = read_table(spark, layout, "posts")
    keep = [f.name for f in rtype.translatable_fields]
    return raw.select(raw.columns[0], "locale", *keep)


def document_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each collection document row's export label (latest row per id and locale)."""
    layout, spec = setup(spark, data_dir)
    frames = []
    for rtype in ex.exposed_with_tables(spark, layout, spec, collections_only=True):
        lf = rtype.label_field
        docs = documents(spark, layout, rtype, fields=[lf.name] if lf else [])
        frames.append(latest_rows(docs).select("resource_type", "resource_id", "locale", ex.label_column(rtype).alias("label")))
    return ex.union_all(frames)


def _atom_counts(docs: DataFrame, rtype) -> Column:
    sizes = [F.size(F.coalesce(F.col(atom_column(f.name)), empty_atoms())) for f in rtype.translatable_fields]
    return sum(sizes[1:], sizes[0]) if sizes else F.lit(0)


def _field_counts(docs: DataFrame, rtype) -> Column:
    has = [F.when(F.size(F.coalesce(F.col(atom_column(f.name)), empty_atoms())) > 0, 1).otherwise(0) for f in rtype.translatable_fields]
    return sum(has[1:], has[0]) if has else F.lit(0)


def empty_documents(spark: SparkSession, data_dir: str, locale: str = DEFAULT_LOCALE) -> DataFrame:
    """Exposed documents with a row in the locale but nothing to translate in it."""
    layout, spec = setup(spark, data_dir)
    frames = []
    for rtype in ex.exposed_with_tables(spark, layout, spec):
        docs = ex.documents_with_atoms(spark, layout, rtype, locale)
        frames.append(docs.where(_atom_counts(docs, rtype) == 0).select("resource_type", "resource_id"))
    return ex.union_all(frames)


def export_singletons(spark: SparkSession, data_dir: str, locale: str = DEFAULT_LOCALE) -> DataFrame:
    """Each exposed singleton with content in the locale, one row per field with atoms."""
    layout, spec = setup(spark, data_dir)
    types = [t for t in ex.exposed_with_tables(spark, layout, spec) if t.is_singleton]
    return ex.resources(spark, layout, spec, locale, types).select("resource_type", "resource_id", "field", "value", "label")


def export_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translation workload per type and locale: documents, atoms, characters, distinct strings."""
    layout, spec = setup(spark, data_dir)
    atoms = ex.extract_atoms(spark, layout, spec)
    return atoms.groupBy("resource_type", "locale").agg(
        F.count_distinct("resource_id").alias("n_docs"),
        F.count("*").alias("n_atoms"),
        F.sum(F.char_length("value")).cast("long").alias("n_chars"),
        F.count_distinct("value").alias("n_distinct_values"),
    )


def export_with_fallback(spark: SparkSession, data_dir: str, locale: str = "fr", default: str = DEFAULT_LOCALE) -> DataFrame:
    """A target locale as readers see it with fallback on: each localized field takes the
    target value when not null, else the default locale's value."""
    layout, spec = setup(spark, data_dir)
    frames = []
    for rtype in ex.exposed_with_tables(spark, layout, spec, collections_only=True):
        names = [f.name for f in rtype.translatable_fields]
        docs = documents(spark, layout, rtype, fields=names).where(F.col("locale").isin(locale, default))
        docs = latest_rows(docs)
        is_target = F.col("locale") == F.lit(locale)
        aggs = []
        for n in names:
            aggs.append(F.first(F.when(is_target, F.col(n)), ignorenulls=True).alias(f"_t_{n}"))
            aggs.append(F.first(F.when(~is_target, F.col(n)), ignorenulls=True).alias(f"_d_{n}"))
        merged = docs.groupBy("resource_type", "resource_id").agg(*aggs)
        chosen = merged.select(
            "resource_type",
            "resource_id",
            *[F.coalesce(F.col(f"_t_{n}"), F.col(f"_d_{n}")).alias(n) for n in names],
            *[(F.col(f"_t_{n}").isNull() & F.col(f"_d_{n}").isNotNull()).alias(f"_from_default_{n}") for n in names],
        )
        chosen = with_field_atoms(chosen, rtype, layout)
        entries = [
            F.struct(
                F.lit(n).alias("field"),
                ex.field_value(rtype, n).alias("value"),
                F.col(f"_from_default_{n}").alias("from_default"),
            )
            for n in names
        ]
        rows = chosen.select("resource_type", "resource_id", F.inline(F.array(*entries)))
        frames.append(rows.where(F.col("value").isNotNull()))
    return ex.union_all(frames)


# ---------------------------------------------------------------- catalog


def _spec_rows(spark: SparkSession, layout: Layout) -> DataFrame:
    return read_table(spark, layout, "field_specs").withColumn("_row", F.monotonically_increasing_id())


def exposed_types(spark: SparkSession, data_dir: str, requested: list[str] | None = None) -> DataFrame:
    """Types allow-listed for sync with a localized leaf, numbered in export order."""
    layout = Layout(data_dir)
    rows = _spec_rows(spark, layout)
    localized = F.col("localized") & (F.col("leaf_kind") != F.lit("none"))
    types = rows.groupBy("resource_type").agg(
        F.bool_or("exposed").alias("exposed"),
        F.bool_or(localized).alias("has_leaf"),
        F.min("_row").alias("first_seen"),
    )
    types = types.where(F.col("exposed") & F.col("has_leaf"))
    if requested is not None:
        types = types.where(F.col("resource_type").isin(list(requested)))
    is_singleton = F.col("resource_type").startswith(SINGLETON_PREFIX)
    order = Window.orderBy(is_singleton, F.col("first_seen"))
    return types.select(
        "resource_type",
        F.when(is_singleton, F.lit("singleton")).otherwise(F.lit("collection")).alias("kind"),
        (F.row_number().over(order) - 1).cast("int").alias("order"),
    )


def resource_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposed types with kind, document count and display label."""
    layout, spec = setup(spark, data_dir)
    frames = []
    for rtype in ex.exposed_with_tables(spark, layout, spec):
        if rtype.is_singleton:
            count = spark.range(1).select(F.lit(None).cast("long").alias("doc_count"))
        else:
            count = documents(spark, layout, rtype, fields=[]).agg(F.count_distinct("resource_id").alias("doc_count"))
        name = rtype.name[len(SINGLETON_PREFIX):] if rtype.is_singleton else rtype.name
        frames.append(
            count.select(
                F.lit(rtype.name).alias("resource_type"),
                F.lit(rtype.kind).alias("kind"),
                "doc_count",
                F.lit(display_label(name)).alias("display_label"),
                F.lit(len(rtype.translatable_fields)).cast("int").alias("n_fields"),
            )
        )
    return ex.union_all(frames)


def catalog_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exposed type, its translatable fields with label, tag, behaviour and rules."""
    layout = Layout(data_dir)
    rows = _spec_rows(spark, layout)
    exposed = exposed_types(spark, data_dir).select("resource_type")
    localized = F.col("localized") & (F.col("leaf_kind") != F.lit("none"))
    top = F.col("leaf_path") == F.lit("")
    fields = rows.join(exposed, "resource_type", "left_semi").groupBy("resource_type", F.col("field_name").alias("field")).agg(
        F.bool_or(localized).alias("translatable"),
        F.first("field_kind").alias("field_kind"),
        F.min("position").alias("position"),
        F.first("label", ignorenulls=True).alias("label"),
        F.first("content_type", ignorenulls=True).alias("declared_type"),
        F.first("behavior", ignorenulls=True).alias("behavior"),
        F.first(F.when(top, F.col("min_length")), ignorenulls=True).alias("min_length"),
        F.first(F.when(top, F.col("max_length")), ignorenulls=True).alias("max_length"),
        F.bool_or("as_label").alias("as_label"),
        F.bool_or("required").alias("required"),
        F.bool_or("is_unique").alias("is_unique"),
        F.bool_or(top & (F.col("leaf_kind") == F.lit("scalar"))).alias("top_scalar"),
    ).where("translatable")
    is_container = F.col("field_kind").isin(*CONTAINER_KINDS)
    candidate = ~is_container & F.col("top_scalar") & F.col("field").isin("title", "name")
    by_type = Window.partitionBy("resource_type")
    first_named = F.min(F.when(candidate, F.col("position"))).over(by_type)
    any_declared = F.bool_or("as_label").over(by_type)
    first_declared = F.min(F.when(F.col("as_label"), F.col("position"))).over(by_type)
    is_label = F.when(any_declared, F.col("as_label") & (F.col("position") == first_declared)).otherwise(
        candidate & (F.col("position") == first_named)
    )
    derived = _humanize(F.col("field"))
    return fields.select(
        "resource_type",
        "field",
        F.coalesce(F.col("label"), derived).alias("field_label"),
        F.coalesce(F.col("declared_type"), F.when(is_container, F.lit("JSON"))).alias("content_type"),
        "behavior",
        F.col("min_length").cast("int").alias("min_length"),
        F.col("max_length").cast("int").alias("max_length"),
        F.coalesce(is_label, F.lit(False)).alias("is_label"),
        "required",
        "is_unique",
    )


def _humanize(name: Column) -> Column:
    """Column form of the display-label rule: split on ``_``, ``-`` and lower-to-upper
    changes, raise each word's first letter, keep the rest."""
    spaced = F.trim(F.regexp_replace(F.regexp_replace(F.regexp_replace(name, r"[_\-]+", " "), r"([a-z])([A-Z])", "$1 $2"), r"\s+", " "))
    words = F.split(spaced, " ")
    raised = F.transform(words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 1 << 30)))
    return F.when(spaced == F.lit(""), name).otherwise(F.array_join(raised, " "))


# ---------------------------------------------------------------- requests


def _requested(spark: SparkSession, data_dir: str, answer) -> DataFrame:
    """Logged single-resource requests (``q_type, q_id, q_locale``) beside the document they
    name, if there is one, with the columns that ``answer(docs, rtype)`` makes of it."""
    from ..sources.requests import read_requests

    layout, spec = setup(spark, data_dir)
    reqs = read_requests(spark, layout).where(F.col("endpoint") == F.lit("resource")).select(
        "request_id",
        F.col("resource_type").alias("q_type"),
        F.col("resource_id").alias("q_id"),
        F.coalesce(F.col("locale"), F.lit(DEFAULT_LOCALE)).alias("q_locale"),
    )
    frames = []
    for rtype in ex.exposed_with_tables(spark, layout, spec):
        wanted = reqs.where(F.col("q_type") == F.lit(rtype.name)).select(
            F.col("q_id").alias("resource_id"), F.col("q_locale").alias("locale")
        )
        docs = ex.documents_with_atoms(spark, layout, rtype, only=wanted)
        frames.append(docs.select("resource_type", "resource_id", "locale", *answer(docs, rtype), ex.label_column(rtype).alias("label")))
    cond = (
        (F.col("q_type") == F.col("resource_type"))
        & (F.col("q_id") == F.col("resource_id"))
        & (F.col("q_locale") == F.col("locale"))
    )
    return reqs.join(ex.union_all(frames), cond, "left").withColumn("found", F.col("resource_type").isNotNull())


def lookup_requested_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each logged single-resource request with the document's field count and label."""
    counted = _requested(spark, data_dir, lambda docs, rtype: [_field_counts(docs, rtype).cast("int").alias("n_fields")])
    return counted.select("request_id", "found", "n_fields", "label")


def export_page_requests_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each logged single-resource request with the document's whole content.

    One row per request and field with content; a document without any, or a request that
    names none, has one row without a field.
    """
    with_fields = _requested(spark, data_dir, lambda docs, rtype: [F.filter(ex.field_entries(rtype), lambda f: f["value"].isNotNull()).alias("fields")])
    return with_fields.select(
        "request_id", F.col("q_type").alias("resource_type"), F.col("q_id").alias("resource_id"), "found", "label", F.inline_outer("fields")
    ).select("request_id", "resource_type", "resource_id", "found", "label", "field", "value", "content_type")


# ---------------------------------------------------------------- full export and paging


def full_export(spark: SparkSession, data_dir: str, locale: str = DEFAULT_LOCALE) -> DataFrame:
    """Exposed collections then singletons in one locale: one row per document and
    field with content, with the document's label and the field's content tag."""
    layout, spec = setup(spark, data_dir)
    return ex.full_export(spark, layout, spec, locale)


def write_full_export(spark: SparkSession, data_dir: str, out_dir: str, locale: str = DEFAULT_LOCALE) -> dict[str, str]:
    """The export job: resources written as JSON grouped by type, and the tree values
    extraction could not read written apart, so none is lost silently."""
    from .audit import quarantine_invalid_json

    paths = {"resources": f"{out_dir}/resources"}
    ex.write_export(full_export(spark, data_dir, locale), paths["resources"])
    paths["invalid_json"] = quarantine_invalid_json(spark, data_dir, out_dir)
    return paths


def request_cursor_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged request's paging arguments as the API reads them."""
    from ..sources.requests import read_requests

    reqs = read_requests(spark, Layout(data_dir))
    return reqs.select("request_id", "endpoint", "limit", "cursor_type", "cursor_id", "cursor_status")


def _paged_resources(spark, layout, spec, locale=None):
    from ..operators import paging

    types = ex.exposed_with_tables(spark, layout, spec)
    keys = ex.resource_keys(spark, layout, spec, locale, types)
    return paging.with_type_rank(keys, spec.exposed()), spec.exposed()


def export_page_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each logged export request with its page and next cursor."""
    from ..operators import paging
    from ..sources.requests import read_requests

    layout, spec = setup(spark, data_dir)
    reqs = read_requests(spark, layout).where(F.col("endpoint") == F.lit("resources")).select(
        "request_id",
        F.coalesce(F.col("locale"), F.lit(DEFAULT_LOCALE)).alias("locale"),
        "types",
        "limit",
        "cursor_status",
        "cursor_type",
        "cursor_id",
    )
    resources, types = _paged_resources(spark, layout, spec)
    wanted = reqs.select("locale").distinct()
    resources = resources.join(wanted, "locale", "left_semi")
    return paging.page_requests(resources, reqs, types)


def export_all_pages(spark: SparkSession, data_dir: str, limit: int = 100, locale: str = DEFAULT_LOCALE) -> DataFrame:
    """Every page from an empty cursor until no cursor returns, in one pass."""
    from ..operators import paging

    if not 1 <= limit <= 1000:
        raise ValueError("limit must be between 1 and 1000")
    layout, spec = setup(spark, data_dir)
    resources, _ = _paged_resources(spark, layout, spec, locale)
    return paging.all_pages(resources, limit)
