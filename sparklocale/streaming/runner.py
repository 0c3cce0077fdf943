"""Structured Streaming plumbing shared by the continuous jobs.

A job reads a table as a file stream and hands each micro-batch to a function that
returns the rows to keep for that batch.  The rows are written to
``<out>/batch_id=<n>/run=<id>``.  A replayed batch (after a stop between writing and
committing) writes a new run beside the old one instead of deleting anything, and
readers take exactly one completed run per batch, so every batch counts once.  The
stream's checkpoint folder records progress, so a restart resumes after the last
committed batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark._jsc.hadoopConfiguration())


def stream_source(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a Parquet table, which may be one file or a folder of files.

    The schema is taken from the files present now; new files must share it.
    """
    hpath, fs = _fs(spark, path)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    parent = path.rstrip("/").rsplit("/", 1)
    # A one-character class makes the file name a pattern that matches only itself.
    pattern = f"{parent[0]}/{parent[1][:-1]}[{parent[1][-1]}]"
    return reader.option("basePath", parent[0]).parquet(pattern)


def batch_writer(out_dir: str, build: Callable[[DataFrame, int], DataFrame | dict[str, DataFrame]]) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing ``build(batch, batch_id)`` to a new run folder.

    ``build`` returns one DataFrame, or several by name; each named output goes to
    ``<out>/<name>/batch_id=<n>/run=<id>`` and is read back with ``committed``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = build(batch, batch_id)
        run = uuid.uuid4().hex
        outputs = rows if isinstance(rows, dict) else {"": rows}
        for name, df in outputs.items():
            base = f"{out_dir}/{name}" if name else out_dir
            df.write.mode("errorifexists").parquet(f"{base}/batch_id={batch_id}/run={run}")

    return write


def run_stream(
    source: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    build: Callable[[DataFrame, int], DataFrame | dict[str, DataFrame]],
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start the stream; with ``available_now`` it processes what is there and stops.

    Returns the ``StreamingQuery`` (already finished when ``available_now``).
    """
    writer = source.writeStream.foreachBatch(batch_writer(out_dir, build)).option("checkpointLocation", checkpoint_dir)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    else:
        query = writer.trigger(processingTime=processing_time or "1 minute").start()
    return query


def committed(spark: SparkSession, out_dir: str, schema: str | None = None) -> DataFrame:
    """Rows of every batch written so far, one completed run per batch.

    A run is complete when its ``_SUCCESS`` marker exists.  Columns gain ``batch_id``.
    """
    _, fs = _fs(spark, out_dir)
    jvm = spark._jvm
    marks = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{out_dir}/batch_id=*/run=*/_SUCCESS")) or []
    # File listing only: pick the first completed run of each batch by its folder name.
    chosen: dict[str, str] = {}
    for m in marks:
        run_dir = str(m.getPath().getParent().toString())
        batch = run_dir.rsplit("/", 2)[-2]
        if batch not in chosen or run_dir < chosen[batch]:
            chosen[batch] = run_dir
    if not chosen:
        if schema is None:
            raise ValueError(f"no completed batch under {out_dir}")
        return spark.createDataFrame([], f"{schema}, batch_id long")
    rows = spark.read.option("basePath", out_dir).parquet(*sorted(chosen.values()))
    return rows.drop("run").withColumn("batch_id", F.col("batch_id").cast("long"))
