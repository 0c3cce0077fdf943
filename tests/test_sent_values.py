"""Limits and pointers as callers may send them; all values are made up for the test."""

from types import SimpleNamespace

from pyspark.sql import functions as F

from sparklocale.operators.imports import route


def test_whole_json_field_claims_pointers_with_line_breaks(spark):
    leaf = SimpleNamespace(steps=[], kind="json", path="", depth=0)
    field = SimpleNamespace(localized_leaves=[leaf])
    rows = spark.createDataFrame([("/a\nb/c",), ("/a\n",), ("",)], "p string")
    assert [r.leaf for r in rows.select(route(field, F.col("p")).alias("leaf")).collect()] == ["", "", ""]
