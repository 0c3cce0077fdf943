"""Translation memory: texts translated before, offered for documents that have no translation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json_text import parse_json
from ..functions.scan import with_ordinal
from ..operators import export as ex
from ..session import materialize
from ..sources.documents import Layout, documents, read_spec
from ..spec import CONFIGURED_LOCALES, DEFAULT_LOCALE, Spec

DOCUMENT = ("resource_type", "resource_id")
TARGETS = tuple(loc for loc in CONFIGURED_LOCALES if loc != DEFAULT_LOCALE)


def translation_memory(atoms: DataFrame) -> DataFrame:
    """The most used translation of every source text: ``locale, source_text, suggestion,
    n_uses, n_rivals``; among equally used ones the first in code point order.

    Pairs are counted before they are compared, so a text that very many documents share
    reaches the second step as one row for each of its different translations.
    """
    place = [*DOCUMENT, "field", "pointer"]
    texts = atoms.where("value != ''")
    source = texts.where(F.col("locale") == F.lit(DEFAULT_LOCALE)).select(*place, F.col("value").alias("source_text"))
    target = texts.where(F.col("locale") != F.lit(DEFAULT_LOCALE)).select(*place, "locale", F.col("value").alias("target_text"))
    uses = source.join(target, place).groupBy("locale", "source_text", "target_text").agg(F.count("*").alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("n"), "target_text"))
    found = uses.groupBy("locale", "source_text").agg(best.alias("best"), (F.count("*") - 1).alias("n_rivals"))
    return found.select("locale", "source_text", F.col("best.target_text").alias("suggestion"), (-F.col("best.n")).alias("n_uses"), "n_rivals")


def missing_translations(spark: SparkSession, layout: Layout, spec: Spec, targets: tuple[str, ...] = TARGETS) -> DataFrame:
    """Exposed documents with a source row but none in a target locale: ``resource_type,
    resource_id, locale``."""
    rows = ex.union_all([documents(spark, layout, t, fields=[]).select(*DOCUMENT, "locale") for t in ex.exposed_with_tables(spark, layout, spec)])
    stored = rows.groupBy(*DOCUMENT).agg(F.collect_set(F.when(F.col("locale").isin(DEFAULT_LOCALE, *targets), F.col("locale"))).alias("stored"))
    wanted = F.array_except(F.array(*map(F.lit, targets)), F.col("stored"))
    return stored.where(F.array_contains("stored", DEFAULT_LOCALE)).select(*DOCUMENT, F.explode(wanted).alias("locale"))


def pretranslate_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts of untranslated documents that were translated elsewhere, with the suggestion.

    A text matches as it stands, whatever its type and field.  Texts without a match give no row.
    """
    layout = Layout(data_dir)
    spec = read_spec(spark, layout)
    atoms = ex.extract_atoms(spark, layout, spec)
    atoms = materialize(atoms.where(F.col("locale").isin(DEFAULT_LOCALE, *TARGETS)))
    texts = atoms.where(F.col("locale") == F.lit(DEFAULT_LOCALE)).select(*DOCUMENT, "field", "pointer", F.col("value").alias("source_text"))
    open_texts = texts.join(missing_translations(spark, layout, spec), [*DOCUMENT])
    found = open_texts.join(translation_memory(atoms), ["locale", "source_text"])
    return found.select(*DOCUMENT, "locale", "field", "pointer", "source_text", "suggestion", "n_uses", "n_rivals")


def import_items(suggestions: DataFrame, spec: Spec, batch_id: int = 1, batch_size: int = 500) -> DataFrame:
    """Suggestions as import items, one for each document and locale, in batches of
    ``batch_size`` from ``batch_id`` on."""
    scalars = [F.struct(F.lit(t.name), F.lit(f.name)) for t in spec.exposed() for f in t.translatable_fields if f.is_scalar_field or f.extracts_text]
    item = [*DOCUMENT, "locale"]
    texts = suggestions.groupBy(*item, "field").agg(F.map_from_entries(F.collect_list(F.struct("pointer", "suggestion"))).alias("texts"))
    plain = F.struct("resource_type", "field").isin(*scalars) if scalars else F.lit(False)
    sent = F.when(plain, F.try_element_at("texts", F.lit("")).cast("variant")).otherwise(parse_json(F.to_json("texts")))
    data = texts.groupBy(*item).agg(F.map_from_entries(F.collect_list(F.struct("field", sent))).alias("data"))
    body = F.struct(
        F.col("resource_type").alias("type"), F.col("resource_id").alias("id"), F.lit(DEFAULT_LOCALE).alias("sourceLocale"), F.col("locale").alias("targetLocale"), "data"
    )
    numbered = with_ordinal(data.select(*item, F.to_json(body).alias("body")), item, "n")
    return numbered.select(
        (F.lit(batch_id) + F.floor(F.col("n") / batch_size)).cast("long").alias("batch_id"),
        (F.col("n") % batch_size).cast("int").alias("item_index"),
        F.current_timestamp().alias("received_at"),
        "body",
    )


def write_pretranslations(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write import items that fill untranslated documents with known translations."""
    items = import_items(pretranslate_missing(spark, data_dir), read_spec(spark, data_dir))
    items.write.mode("errorifexists").parquet(out_path)
