"""Continuous jobs: the pending queue, the changed-document export and the import.

Each runs a Structured Streaming query over a table read as a file stream and writes
every micro-batch once (see ``streaming.runner``).  The functions taking
``(spark, data_dir)`` run the stream over what is there now, in a fresh folder of the
shared work folder, and return the final table; the ``start_*`` functions take their
own output and checkpoint folders so a stopped job resumes where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import changes as ch
from ..operators import export as ex
from ..session import fresh_dir
from ..sources.documents import Layout, documents, latest_rows, read_spec
from ..spec import DEFAULT_LOCALE, Spec
from ..streaming.runner import committed, run_stream, stream_source

PENDING_SCHEMA = "resource_type string, resource_id string, updated_at timestamp"


# ---------------------------------------------------------------- pending queue


def pending_delta(batch: DataFrame, spec: Spec) -> DataFrame:
    """One micro-batch's contribution to the queue: per document, its latest enqueueing
    edit in the batch.  Repeated deliveries in the batch count once; across batches
    they cannot change a maximum, so no state is kept between batches."""
    return ch.pending_queue(ch.capture_changes(batch, spec)).select("resource_type", "resource_id", "updated_at")


def start_capture(
    spark: SparkSession, data_dir: str, out_dir: str, checkpoint_dir: str, available_now: bool = True, max_files_per_trigger: int | None = None
):
    """Keep the pending queue from the edit log as a stream.  No watermark: a late edit
    is never dropped, it only raises its document's time if it is the latest."""
    layout = Layout(data_dir)
    spec = read_spec(spark, layout)
    source = stream_source(spark, layout.path("change_events"), max_files_per_trigger)
    return run_stream(source, out_dir, checkpoint_dir, lambda b, _: pending_delta(b, spec), available_now)


def pending_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The queue as of the committed batches: the latest edit per document."""
    deltas = committed(spark, out_dir, PENDING_SCHEMA)
    return deltas.groupBy("resource_type", "resource_id").agg(F.max("updated_at").alias("updated_at"))


def capture_changes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pending queue maintained from the edit stream, read to its end."""
    work = fresh_dir(spark, "pending")
    start_capture(spark, data_dir, f"{work}/deltas", f"{work}/checkpoint")
    return pending_table(spark, f"{work}/deltas")


# ---------------------------------------------------------------- changed-document export


def changed_resources(spark: SparkSession, layout: Layout, spec: Spec, captured: DataFrame, locale: str = DEFAULT_LOCALE) -> DataFrame:
    """Documents edited in ``captured`` (``resource_type, resource_id, changed_at``) that
    have content in ``locale``: ``n_fields`` and ``last_changed_at``.  Only the edited
    documents are extracted."""
    edited = captured.groupBy("resource_type", "resource_id").agg(F.max("changed_at").alias("last_changed_at"))
    frames = []
    for t in ex.exposed_with_tables(spark, layout, spec, collections_only=True):
        keys = edited.where(F.col("resource_type") == F.lit(t.name))
        docs = documents(spark, layout, t, fields=[f.name for f in t.translatable_fields]).where(F.col("locale") == F.lit(locale))
        docs = latest_rows(docs.join(keys.select("resource_id"), "resource_id", "left_semi"))
        sized = ex.with_field_atoms(docs, t, layout)
        counted = sized.select("resource_type", "resource_id", ex.fields_with_content(t).cast("int").alias("n_fields"))
        frames.append(counted.where(F.col("n_fields") > 0).join(keys, ["resource_type", "resource_id"]))
    return ex.union_all(frames)


def start_changed_export(
    spark: SparkSession, data_dir: str, out_dir: str, checkpoint_dir: str, available_now: bool = True, max_files_per_trigger: int | None = None
):
    """Export the documents captured in each micro-batch of the edit stream."""
    layout = Layout(data_dir)
    spec = read_spec(spark, layout)
    source = stream_source(spark, layout.path("change_events"), max_files_per_trigger)

    def build(batch: DataFrame, _: int) -> DataFrame:
        captured = ch.capture_changes(batch, spec).select("resource_type", "resource_id", "changed_at")
        return changed_resources(spark, layout, spec, captured)

    return run_stream(source, out_dir, checkpoint_dir, build, available_now)


def changed_export_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document exported by the stream: its fields with content and last edit."""
    work = fresh_dir(spark, "changed-export")
    start_changed_export(spark, data_dir, f"{work}/exports", f"{work}/checkpoint")
    rows = committed(spark, f"{work}/exports", "resource_type string, resource_id string, n_fields int, last_changed_at timestamp")
    return rows.groupBy("resource_type", "resource_id").agg(
        F.max("n_fields").alias("n_fields"), F.max("last_changed_at").alias("last_changed_at")
    )


# ---------------------------------------------------------------- import


REPORT_SCHEMA = (
    "import_batch long, item_index int, status string, error_code string, n_accepted int, n_dropped int, n_diffs int, received_at timestamp"
)


def start_import(
    spark: SparkSession, data_dir: str, out_dir: str, checkpoint_dir: str, available_now: bool = True, max_files_per_trigger: int | None = None
):
    """Import translation batches as they arrive.  Each micro-batch is imported as a set
    (validation, overlay, seeding, collisions, checks, diffs) and its report written once."""
    from . import imports

    layout = Layout(data_dir)
    source = stream_source(spark, layout.path("import_items"), max_files_per_trigger)

    def build(batch: DataFrame, _: int) -> dict[str, DataFrame]:
        # Documents as earlier micro-batches left them: their written rows win.
        p = imports.prepared(spark, data_dir, items=batch, written_dir=out_dir)
        out = imports.run_import(p, write_all=True)
        written = {"report": out.report.withColumnRenamed("batch_id", "import_batch")}
        written["diffs"] = out.diffs.withColumnRenamed("batch_id", "import_batch")
        for t in p.types:
            written[f"documents_{t.name.replace(':', '_')}"] = imports.upsert_locale(p, out, t)
        return written

    return run_stream(source, out_dir, checkpoint_dir, build, available_now)


def import_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report of every item imported by the stream, read to its end.  The stream
    also writes each micro-batch's diffs and upserted target-locale rows per type, and
    each micro-batch reads the documents as the earlier ones wrote them."""
    work = fresh_dir(spark, "import")
    start_import(spark, data_dir, f"{work}/imports", f"{work}/checkpoint")
    rows = committed(spark, f"{work}/imports/report", REPORT_SCHEMA)
    return rows.select(
        F.col("import_batch").alias("batch_id"), "item_index", "status", "error_code", "n_accepted", "n_dropped", "n_diffs",
        F.col("batch_id").alias("micro_batch"),
    )
