"""Mixing of sources to target shares, in whole documents.

Every document has an expected number of copies: its source's target size over its
source's size.  The whole part is taken as it is, and the fractions are settled by pivotal
dependent rounding: two fractions exchange words at random until one becomes 0 or 1, so a
source's total never changes while each document keeps its chance.  Groups of a bounded
number of documents are settled in parallel; what remains of each, one document at most,
is combined in a tree until one document per source is left, which is rounded.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparklocale.llm.tables import unused_names
from sparklocale.llm.text import word_array
from sparklocale.session import materialize

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
GROUP = 400


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``source``, its size in words and its target.  ``sizes`` has ``source`` and ``size``.

    Weights are dealt out repeatedly in code-point order of the sources, null last.  The
    targets add up to all words; a source gets at most ``most`` times its size, and the
    excess is shared again by weight.  In order of size over weight, the capped sources
    come first, so one pass over running sums finds them.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int")))
    by_ratio = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    rate = (F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    )
    # The rate rises from source to source while they hit their caps and falls after, so
    # the largest one is the rate at which the rest share what is left.
    return weighted.withColumn("rate", rate).select(
        "source",
        "source_size",
        F.least((most * F.col("source_size")).cast("double"), F.max("rate").over(everything) * F.col("weight")).alias("target"),
    )


def settle(group: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Pivotal rounding of one group: all ``part`` values but at most one become 0 or 1.

    Long documents meet first, so what remains in the end is a short one.  ``part`` is
    settled where ``open`` turns false.
    """
    group = group.sort_values(["size", "doc_id", "text_key"], ascending=[False, True, True], kind="stable", ignore_index=True)
    size, part, opened = group["size"].to_numpy(float), group["part"].to_numpy(float).copy(), np.zeros(len(group), bool)
    first = group.iloc[0]
    chance = np.random.default_rng([seed, xxhash.xxh3_64_intdigest(f"{first['doc_id']} {first['text_key']} {len(group)}")])
    held = -1
    for i, draw in enumerate(chance.random(len(group))):
        if not 1e-9 < part[i] < 1 - 1e-9:
            part[i] = round(part[i])
            continue
        if held < 0:
            held = i
            continue
        a, b = held, i
        # Words that can go from b to a, and from a to b, before one of them is settled.
        up = min((1 - part[a]) * size[a], part[b] * size[b])
        down = min(part[a] * size[a], (1 - part[b]) * size[b])
        moved = up if draw * (up + down) < down else -down
        part[a] += moved / size[a]
        part[b] -= moved / size[b]
        still = [x for x in (a, b) if 1e-9 < part[x] < 1 - 1e-9]
        for x in {a, b} - set(still):
            part[x] = round(part[x])
        held = still[0] if still else -1
    if held >= 0:
        opened[held] = True
    return group.assign(part=part, open=opened)


def copies(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 7, group: int = GROUP) -> DataFrame:
    """How often the mix takes each row of ``docs`` (``doc_id``, ``text``, ``source``).

    The result depends on the rows alone, not on how they are dealt over tasks.  A
    document without words is never taken.
    """
    sized = materialize(
        docs.select(F.col("doc_id").cast("long"), "source", F.size(word_array(F.col("text"))).cast("long").alias("size"), F.xxhash64("text").alias("text_key"))
    )
    aims = targets(sized, weights, most)
    groups = F.ceil(F.count("*") / group).cast("long").alias("groups")
    counted = materialize(aims.join(sized.groupBy(F.col("source").alias("_source")).agg(groups), F.col("source").eqNullSafe(F.col("_source"))).drop("_source"))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (
        sized.join(counted.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .drop("_source")
        .withColumn("expected", F.when(F.col("size") > 0, F.least(expected, F.lit(float(most)))).otherwise(0.0))
        .withColumn("whole", F.floor("expected"))
        .withColumn("part", F.col("expected") - F.col("whole"))
        .withColumn("open", F.lit(True))
        .withColumn("slot", F.pmod(F.xxhash64("doc_id", "text_key"), "groups"))
        .drop("expected", "groups")
    )
    schema = rows.schema
    left = counted.agg(F.max("groups")).first()[0] or 0
    done = []

    def settled_with(seed: int):
        return lambda rows: settle(rows, seed)

    while True:
        settled = materialize(rows.groupBy("source", "slot").applyInPandas(settled_with(seed + len(done)), schema))
        done.append(settled.where(~F.col("open")))
        rows = settled.where("open").withColumn("slot", F.floor(F.col("slot") / group))
        if left <= 1:
            break
        left = -(-left // group)
    done.append(rows.withColumn("part", F.round("part")))
    every = done[0]
    for more in done[1:]:
        every = every.unionByName(more)
    return every.select("doc_id", "source", "text_key", "size", "source_size", "target", (F.col("whole") + F.col("part")).cast("long").alias("copies"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with each row as often as the mix takes it, all columns kept.

    Rows with the same ``doc_id`` and text are taken together as often as all of them are.
    """
    own_id, own_key, n, copy, doc_id, text_key = unused_names(docs, "id", "key", "copies", "copy", "doc_id", "text_key")
    taken = copies(docs, **options).groupBy(F.col("doc_id").alias(own_id), F.col("text_key").alias(own_key)).agg(F.sum("copies").alias(n)).where(F.col(n) > 0)
    keyed = docs.withColumns({doc_id: F.col("doc_id").cast("long"), text_key: F.xxhash64("text")}).dropDuplicates([doc_id, text_key])
    same = F.col(own_id).eqNullSafe(F.col(doc_id)) & (F.col(own_key) == F.col(text_key))
    repeated = keyed.join(taken, same).withColumn(copy, F.explode(F.sequence(F.lit(1).cast("long"), F.col(n))))
    return repeated.select(*[F.col(f"`{c}`") for c in docs.columns])


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    return copies(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )
