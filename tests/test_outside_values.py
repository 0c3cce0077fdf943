"""Values from outside are taken only when they are wholly what they claim to be.

All bodies, cursors and documents are made up for the test.
"""

import base64
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from sparklocale.functions.json_text import parse_json
from sparklocale.operators.imports import read_items
from sparklocale.plans import imports
from sparklocale.plans.export import whole_json


@pytest.mark.parametrize(
    ("text", "value"),
    [
        ('{"a": 1}', '{"a":1}'), (" [1, 2] ", "[1,2]"), ("null", "null"), ('"x"', '"x"'), ("3", "3"),
        ('{"a": 1} trailing', None), ("1,2", None), ("1] , [2", None), ('1, "end of text"', None), ("", None), ("{", None), (None, None),
    ],
)
def test_only_whole_json_counts(spark, text, value):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(F.to_json(parse_json(F.col("t")))).first()[0] == value


def test_text_after_the_value(spark):
    body = '{"type": "posts", "id": "1", "targetLocale": "fr", "data": {}}'
    raw = spark.createDataFrame([(1, i, dt.datetime(2026, 1, 1), b) for i, b in enumerate([body, body + " more"])], "batch_id long, item_index int, received_at timestamp, body string")
    assert [r["is_object"] for r in read_items(raw).orderBy("item_index").collect()] == [True, False]
    shipped = spark.createDataFrame([('{"a":1} more',)], "specs string").select(whole_json(F.col("specs"))[0]["value"]).first()[0]
    assert shipped == '{"a":1} more'


def test_references_without_an_id_are_none(spark, data_root, tmp_path):
    posts = spark.read.parquet(f"{data_root}/sf0.001/posts.parquet").where("hero_image IS NOT NULL").limit(2)
    posts.withColumn("content", F.lit(None).cast("string")).withColumn("hero_image", F.col("hero_image").withField("id", F.lit(None).cast("long"))).write.parquet(f"{tmp_path}/posts.parquet")
    assert imports.deflate_references(spark, str(tmp_path)).count() == 0
