"""User hooks that replace extraction or overlay of a top-level field.

A hook is a Column-to-Column callable, so it runs in the JVM when written with
built-in functions; it may also wrap a ``pandas_udf``.  Hooks apply to top-level fields
only.  A null field skips ``extract``; an empty result emits nothing.  ``apply``
receives the source value (non-strings as JSON text) and the translated text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..spec import ResourceType, SpecError

ExtractHook = Callable[[Column], Column]
ApplyHook = Callable[[Column, Column], Column]


def as_text(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.StringType):
        return F.col(name)
    if isinstance(dtype, (T.StructType, T.ArrayType, T.MapType)):
        return F.to_json(F.col(name))
    return F.col(name).cast("string")


def extract_custom(docs: DataFrame, rtype: ResourceType, field: str, hook: ExtractHook) -> DataFrame:
    """Atoms of one field produced by ``hook`` instead of the declared leaves."""
    if rtype.field(field) is None:
        raise SpecError(f"{rtype.name} has no field {field!r}")
    value = F.when(F.col(field).isNotNull(), hook(F.col(field)))
    keep = [c for c in ("resource_type", "resource_id", "id_num", "locale", "updated_at") if c in docs.columns]
    return (
        docs.select(*keep, F.lit(field).alias("field"), F.lit("").alias("pointer"), value.cast("string").alias("value"))
        .where(F.col("value").isNotNull() & (F.col("value") != F.lit("")))
    )


def apply_custom(joined: DataFrame, source: str, translated: Column, hook: ApplyHook) -> Column:
    """The value ``hook`` writes for a field, from the source value and the translated text."""
    return hook(as_text(joined, source), translated)
