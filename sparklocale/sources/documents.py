"""Document tables: one Parquet table per collection plus one table of singletons.

Every resource type is read into the same leading columns so that operators can union
types freely:

``resource_type string, resource_id string, id_num long, locale string, updated_at timestamp``

followed by the type's own field columns.  ``id_num`` is the native integer id used for
ordering (null for singletons, whose id is their slug).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..spec import ResourceType, Spec, SpecError

SINGLETON_TABLE = "singletons"
KEY_COLUMNS = ("resource_type", "resource_id", "id_num", "locale", "updated_at")


@dataclass(frozen=True)
class Layout:
    """Where each resource type's documents live.

    Collections are stored in a table named after the type whose first column is the
    integer id; singletons share one table keyed by a slug column.
    """

    data_dir: str
    singleton_table: str = "site_globals"
    slug_column: str = "global_slug"
    tag_column: str = "block_type"
    # Folder of document rows written by earlier import micro-batches, layered over the
    # stored tables (see ``written_rows``); None reads the stored tables alone.
    written_dir: str | None = None

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"


WRITTEN_ORDER = "_written_order"


def written_rows(spark: SparkSession, layout: Layout, rtype: ResourceType, fields: list[str]) -> DataFrame | None:
    """Target-locale rows of one type written by earlier micro-batches, keyed like
    ``documents`` and ranked by the micro-batch that wrote them."""
    if layout.written_dir is None:
        return None
    from ..streaming.runner import committed

    folder = f"{layout.written_dir}/documents_{rtype.name.replace(':', '_')}"
    if not _table_exists(spark, folder):
        return None
    rows = committed(spark, folder)
    num = F.lit(None).cast(T.LongType()) if rtype.is_singleton else F.col("resource_id").cast(T.LongType())
    return rows.select(
        F.lit(rtype.name).alias("resource_type"),
        F.col("resource_id"),
        num.alias("id_num"),
        F.col("locale"),
        F.lit(None).cast(T.TimestampType()).alias("updated_at"),
        *[F.col(n) for n in fields if n in rows.columns],
        (F.col("batch_id") + F.lit(1)).alias(WRITTEN_ORDER),
    )


def read_table(spark: SparkSession, layout: Layout | str, name: str) -> DataFrame:
    if isinstance(layout, str):
        layout = Layout(layout)
    return spark.read.parquet(layout.path(name))


def read_spec(spark: SparkSession, layout: Layout | str) -> Spec:
    return Spec.from_frame(read_table(spark, layout, "field_specs"))


def _table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def table_name(layout: Layout, rtype: ResourceType) -> str:
    return layout.singleton_table if rtype.is_singleton else rtype.name


def has_table(spark: SparkSession, layout: Layout, rtype: ResourceType) -> bool:
    return _table_exists(spark, layout.path(table_name(layout, rtype)))


def id_column(df: DataFrame, rtype: ResourceType, layout: Layout) -> str:
    if rtype.is_singleton:
        return layout.slug_column
    first = df.columns[0]
    if not first.endswith("_id"):
        raise SpecError(f"table of {rtype.name} has no leading id column")
    return first


def documents(
    spark: SparkSession,
    layout: Layout,
    rtype: ResourceType,
    fields: list[str] | None = None,
    extra: list[str] | None = None,
) -> DataFrame:
    """Rows of one resource type with the shared leading columns.

    ``fields`` picks field columns (default: all declared fields that exist); each must
    exist in the table, otherwise the spec cannot apply and ``SpecError`` is raised.
    ``extra`` adds undeclared table columns.
    """
    raw = read_table(spark, layout, table_name(layout, rtype))
    present = set(raw.columns)
    idc = id_column(raw, rtype, layout)
    wanted = fields if fields is not None else [f.name for f in rtype.fields if f.name in present]
    for name in wanted:
        if name not in present:
            raise SpecError(f"{rtype.name}.{name} is declared but the table has no such column")
    if rtype.is_singleton:
        raw = raw.where(F.col(layout.slug_column) == F.lit(rtype.slug))
        rid: Column = F.col(idc)
        num: Column = F.lit(None).cast(T.LongType())
    else:
        rid = F.col(idc).cast("string")
        num = F.col(idc).cast(T.LongType())
    cols = [
        F.lit(rtype.name).alias("resource_type"),
        rid.alias("resource_id"),
        num.alias("id_num"),
        F.col("locale"),
        F.col("updated_at"),
    ]
    cols += [F.col(n) for n in wanted]
    cols += [F.col(n) for n in (extra or []) if n not in wanted]
    stored = raw.select(*cols)
    written = written_rows(spark, layout, rtype, wanted)
    if written is None:
        return stored
    return stored.withColumn(WRITTEN_ORDER, F.lit(0).cast(T.LongType())).unionByName(written, allowMissingColumns=True)


def latest_rows(df: DataFrame, keys: tuple[str, ...] = ("resource_type", "resource_id", "locale")) -> DataFrame:
    """One row per key: the row with the greatest ``updated_at``; exact copies collapse.

    Rows are hash-partitioned by ``resource_id`` alone.  That one shuffle satisfies this
    window and every later window, aggregation or join keyed by the document (their keys
    all contain ``resource_id``), so per-document steps after it add no shuffle.  A
    document has a handful of locale rows, so no partition key is hot.
    """
    from pyspark.sql.window import Window

    order = [F.col("updated_at").desc_nulls_last()]
    if WRITTEN_ORDER in df.columns:
        # rows written by later import micro-batches win over stored rows
        order.insert(0, F.col(WRITTEN_ORDER).desc())
    w = Window.partitionBy(*keys).orderBy(*order)
    clustered = df.repartition("resource_id") if "resource_id" in keys else df
    out = clustered.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    return out.drop(WRITTEN_ORDER) if WRITTEN_ORDER in df.columns else out
