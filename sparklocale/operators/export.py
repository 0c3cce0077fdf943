"""Export: documents to resources with per-field content, labels and content tags.

A resource is one document in one locale.  Its content is one value per field with
atoms: a top-level scalar's or a user function's text, or a container's pointer map as JSON.  Both
are computed from the row's own atom arrays, so packing needs no grouping and the
whole export runs as a scan plus the latest-row deduplication.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.documents import KEY_COLUMNS, Layout, documents, has_table, latest_rows
from ..spec import ResourceType, Spec
from .extract import atom_column, atoms_rows, empty_atoms, with_field_atoms

ATOM_COLUMNS = ["resource_type", "resource_id", "locale", "field", "pointer", "value"]


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def typed_documents(
    spark: SparkSession,
    layout: Layout,
    rtype: ResourceType,
    locale: str | None = None,
    latest: bool = True,
    extra: list[str] | None = None,
    only: DataFrame | None = None,
) -> DataFrame:
    """Rows of one type restricted to its translatable fields, optionally one locale
    (exact match, pushed to the scan) and the latest row per id and locale.

    ``only`` (``resource_id`` and optionally ``locale``) keeps just the documents it
    names, before the latest-row shuffle and before any extraction, so a lookup of a
    few documents never walks the whole table.
    """
    fields = [f.name for f in rtype.translatable_fields]
    df = documents(spark, layout, rtype, fields=fields, extra=extra)
    if locale is not None:
        df = df.where(F.col("locale") == F.lit(locale))
    if only is not None:
        keys = [c for c in ("resource_id", "locale") if c in only.columns]
        df = df.join(only.select(*keys).distinct(), keys, "left_semi")
    return latest_rows(df) if latest else df


def documents_with_atoms(
    spark: SparkSession,
    layout: Layout,
    rtype: ResourceType,
    locale: str | None = None,
    latest: bool = True,
    only: DataFrame | None = None,
) -> DataFrame:
    return with_field_atoms(typed_documents(spark, layout, rtype, locale, latest, only=only), rtype, layout)


def exposed_with_tables(spark: SparkSession, layout: Layout, spec: Spec, collections_only: bool = False) -> list[ResourceType]:
    types = spec.exposed_collections() if collections_only else spec.exposed()
    return [t for t in types if has_table(spark, layout, t)]


def extract_atoms(
    spark: SparkSession,
    layout: Layout,
    spec: Spec,
    locale: str | None = None,
    collections_only: bool = False,
    extra_keys: tuple[str, ...] = (),
) -> DataFrame:
    """Every atom of every exposed document row (latest row per id and locale)."""
    frames = []
    for rtype in exposed_with_tables(spark, layout, spec, collections_only):
        docs = documents_with_atoms(spark, layout, rtype, locale)
        frames.append(atoms_rows(docs, list(rtype.translatable_fields), ["resource_type", "resource_id", "locale", *extra_keys]))
    return union_all(frames)


def field_value(rtype: ResourceType, name: str) -> Column:
    """Export value of one field from its atom array: the text of a top-level scalar, or
    the container's pointer map as a JSON object with pointers in sorted order."""
    fld = rtype.field(name)
    atoms = F.coalesce(F.col(atom_column(name)), empty_atoms())
    if fld.is_scalar_field or fld.extracts_text:
        value = F.get(atoms, 0)["value"]
    else:
        value = F.to_json(F.map_from_entries(F.array_sort(atoms)))
    return F.when(F.size(atoms) > 0, value)


def label_column(rtype: ResourceType) -> Column:
    lf = rtype.label_field
    if rtype.is_singleton or lf is None:
        return F.lit(None).cast("string")
    return F.col(lf.name).cast("string")


def field_entries(rtype: ResourceType) -> Column:
    """All translatable fields of a document: an array of ``field, value, content_type``."""
    entries = [
        F.struct(
            F.lit(f.name).alias("field"),
            field_value(rtype, f.name).alias("value"),
            F.lit(f.export_content_type).cast("string").alias("content_type"),
        )
        for f in rtype.translatable_fields
    ]
    return F.array(*entries)


def item_data(rtype: ResourceType) -> Column:
    """A document's content as the data of an import item: ``map<string,variant>``."""
    present = F.filter(field_entries(rtype), lambda e: e["value"].isNotNull())
    return F.map_from_entries(F.transform(present, lambda e: F.struct(e["field"], e["value"].cast("variant"))))


def field_rows(docs: DataFrame, rtype: ResourceType, keep: list[str] | None = None) -> DataFrame:
    """One row per document and field with content: ``field, value, content_type``."""
    keep = keep or list(KEY_COLUMNS)
    rows = docs.select(*keep, label_column(rtype).alias("label"), F.inline(field_entries(rtype)))
    return rows.where(F.col("value").isNotNull())


def resources(
    spark: SparkSession,
    layout: Layout,
    spec: Spec,
    locale: str | None = "en",
    types: list[ResourceType] | None = None,
    only: DataFrame | None = None,
) -> DataFrame:
    """Resource fields of the exposed types in a locale (``None``: every locale).

    ``only`` (``resource_type, resource_id``) restricts the export to those documents."""
    chosen = types if types is not None else exposed_with_tables(spark, layout, spec)
    frames = []
    for t in chosen:
        keys = None if only is None else only.where(F.col("resource_type") == F.lit(t.name))
        frames.append(field_rows(documents_with_atoms(spark, layout, t, locale, only=keys), t))
    return union_all(frames)


def full_export(spark: SparkSession, layout: Layout, spec: Spec, locale: str = "en") -> DataFrame:
    return resources(spark, layout, spec, locale).select(
        "resource_type", "resource_id", "field", "value", "label", "content_type"
    )


def write_export(df: DataFrame, path: str, max_records_per_file: int = 100_000) -> None:
    """Write resources as JSON grouped by type: one folder per ``resource_type``.

    Each task writes its own files per type, so a large type is written in parallel.
    The folder must not exist yet; nothing is overwritten.
    """
    (
        df.sortWithinPartitions("resource_type")
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("resource_type")
        .json(path)
    )


def fields_with_content(rtype: ResourceType) -> Column:
    """Number of fields of a row (with atom columns) that have at least one atom."""
    has = [F.when(F.size(F.coalesce(F.col(atom_column(f.name)), empty_atoms())) > 0, 1).otherwise(0) for f in rtype.translatable_fields]
    return sum(has[1:], has[0]) if has else F.lit(0)


def resource_keys(
    spark: SparkSession,
    layout: Layout,
    spec: Spec,
    locale: str | None = None,
    types: list[ResourceType] | None = None,
    keep_empty: bool = False,
    only: DataFrame | None = None,
) -> DataFrame:
    """Documents of the exposed types as resource keys: ``resource_type, resource_id,
    id_num, locale, n_fields, label`` (latest row per id and locale).  Documents with
    nothing to translate are left out unless ``keep_empty``."""
    chosen = types if types is not None else exposed_with_tables(spark, layout, spec)
    frames = []
    for t in chosen:
        keys = None if only is None else only.where(F.col("resource_type") == F.lit(t.name))
        docs = documents_with_atoms(spark, layout, t, locale, only=keys)
        rows = docs.select(
            "resource_type", "resource_id", "id_num", "locale",
            fields_with_content(t).cast("int").alias("n_fields"), label_column(t).alias("label"),
        )
        frames.append(rows if keep_empty else rows.where(F.col("n_fields") > 0))
    return union_all(frames)
