"""Streaming jobs end equal to their batch counterparts, also across a restart."""

import pytest
from pyspark.sql import functions as F

from sparklocale.plans import imports, streams


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def _copy(spark, src, dst, tables):
    for t in tables:
        spark.read.parquet(f"{src}/{t}.parquet").write.parquet(f"{dst}/{t}.parquet")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _import_run(spark, data, out, ck, parts, items):
    log = f"{data}/import_items.parquet"
    for part in parts:
        items.where(F.col("batch_id") % 3 == part).coalesce(1).write.mode("append").parquet(log)
    streams.start_import(spark, data, out, ck, max_files_per_trigger=1)


def test_import_stream_restart_equals_one_run(spark, small, tmp_path):
    from sparklocale.streaming.runner import committed

    items = spark.read.parquet(f"{small}/import_items.parquet")
    reports = []
    for name, stops in (("once", [[0, 1, 2]]), ("restarted", [[0], [1, 2]])):
        data = str(tmp_path / name / "data")
        _copy(spark, small, data, ["field_specs", "posts", "categories", "products", "site_globals"])
        out, ck = str(tmp_path / name / "out"), str(tmp_path / name / "ck")
        for parts in stops:
            _import_run(spark, data, out, ck, parts, items)
        report = committed(spark, f"{out}/report", streams.REPORT_SCHEMA)
        reports.append(_rows(report.drop("batch_id", "received_at")))
    assert reports[0] == reports[1]
    assert len(reports[0]) == items.count()
    assert len({(r[0], r[1]) for r in reports[0]}) == len(reports[0])


def test_import_stream_reads_earlier_micro_batches(spark, data_root, tmp_path):
    import datetime as dt
    import json

    from sparklocale.streaming.runner import committed

    src = f"{data_root}/sf0.001"
    data = str(tmp_path / "data")
    _copy(spark, src, data, ["field_specs", "posts", "categories", "site_globals"])
    schema = spark.read.parquet(f"{src}/products.parquet").schema
    t0 = dt.datetime(2026, 3, 1)
    # made-up products and items for the test
    products = [
        {"product_id": i, "locale": "en", "name": n, "sku": f"S{i}", "brand": "b", "price": 1.0, "variants": None, "specs": None, "updated_at": t0}
        for i, n in ((10, "Lamp"), (11, "Desk"))
    ]
    spark.createDataFrame(products, schema).write.parquet(f"{data}/products.parquet")
    log = f"{data}/import_items.parquet"
    for batch, pid in ((1, "10"), (2, "11")):
        body = json.dumps({"type": "products", "id": pid, "targetLocale": "fr", "data": {"name": "Lampe"}})
        spark.createDataFrame([(batch, 0, t0 + dt.timedelta(hours=batch), body)], "batch_id long, item_index int, received_at timestamp, body string").write.mode("append").parquet(log)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    streams.start_import(spark, data, out, ck, max_files_per_trigger=1)
    report = {r["import_batch"]: r["error_code"] for r in committed(spark, f"{out}/report").collect()}
    # the second micro-batch sees the name the first one wrote for product 10
    assert report == {1: None, 2: "all_fields_collided"}
    # read as one set against the stored tables, neither item collides
    assert {r["batch_id"]: r["error_code"] for r in imports.import_report(spark, data).collect()} == {1: None, 2: None}
