"""Intermediate results as tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparklocale.session import fresh_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once and read it back.

    This cuts the lineage and survives lost executors.  Small results become few files,
    whatever the number of shuffle partitions, and later steps read only the columns they
    use.
    """
    folder = fresh_dir(df.sparkSession, "table")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def unused_names(df: DataFrame, *names: str) -> list[str]:
    """``names`` with as many underscores before them as ``df`` has no column of that name."""
    taken, prefix = {c.lower() for c in df.columns}, "_"
    while any(f"{prefix}{n}".lower() in taken for n in names):
        prefix += "_"
    return [prefix + n for n in names]
