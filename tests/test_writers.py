"""Jobs that write: each writes what its DataFrame holds, into a new folder."""

import pytest
from pyspark.sql import functions as F

from sparklocale.plans import imports


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def test_import_writes_documents_report_diffs_and_its_own_changes(spark, data_dir, tmp_path):
    paths = imports.write_import(spark, data_dir, str(tmp_path / "import"))
    assert spark.read.parquet(paths["report"]).count() == spark.read.parquet(f"{data_dir}/import_items.parquet").count()
    assert spark.read.parquet(paths["diffs"]).count() == imports.translation_diffs(spark, data_dir).count()
    events = spark.read.parquet(paths["changes"])
    assert events.where(F.col("origin") != "import").count() == 0
    posts = spark.read.parquet(paths["posts"])
    assert posts.select("resource_id", "locale").distinct().count() == posts.count()
