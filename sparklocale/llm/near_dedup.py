"""Near-duplicate documents by an inverted join over MinHash signature coordinates.

A document is the set of its word shingles.  Each of 32 hash functions gives the smallest
hash of the set; two sets agree in a coordinate with a chance equal to their Jaccard
similarity.  Documents are posted under their (coordinate, value) pairs, and pairs of
documents that agree in at least ``MATCHES`` coordinates are compared on their full sets.

* Prefix: documents that agree in m of k coordinates share one of any k - m + 1.  Each
  document is posted only under its rarest ones.  Values that nobody shares are dropped,
  so most documents aren't posted at all, and values that a common passage brings to very
  many documents are skipped.
* Postings carry the size of the set and a parity sketch of it (Mitzenmacher, Pagh, Pham,
  "Efficient Estimation for High Similarities using Odd Sketches", 2014), which bounds how
  many shingles two sets differ in.  Texts are moved and compared only where that bound
  leaves a link possible.
* No group is ever expanded into all its pairs.  Equal sets are one node from the start.
  Under each value, documents are first compared with one pivot, the document whose
  values are most common, which is often the origin that copies were made from, then with a
  few more drawn by hash.  Links found so far join documents into components.  In the end
  only documents outside a list's largest component are compared with the rest of the
  list, so no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklocale.llm.components import components
from sparklocale.llm.tables import stored, unused_names
from sparklocale.llm.text import WordHashes, lower_words, mix, windows

COORDINATES = 32
#: Two sets with a similarity of 0.8 agree in fewer coordinates once in 30,000 pairs.
MATCHES = 16
#: How often posting lists are compared with one pivot each before the rest is compared.
PIVOT_TURNS = 2
#: Bits of a parity sketch.
SKETCH_BITS = 512


def shingle_set(words: list[bytes], hashes: WordHashes, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; fewer words than ``size`` are one shingle."""
    return np.unique(windows(hashes.of(words), min(size, len(words)))) if words else np.empty(0, np.uint64)


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, the size of its set, a 128-bit key of the set and its signature.

    The coordinate's number is part of each value.  ``low`` and ``high`` have four bits of
    each coordinate, enough to count quickly in how many two documents may agree.  Each
    bit of ``sketch`` tells whether an odd number of shingles fell on it.  Empty sets have
    no key.
    """
    factors = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    number = np.arange(COORDINATES, dtype=np.uint64)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            sizes, keys, values, low_bits, high_bits, sketches = [], [], [], [], [], []
            for text in batch["text"].tolist():
                found = shingle_set(lower_words(text), hashes, shingle_words)
                sizes.append(len(found))
                keys.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                odd = np.bincount((found >> np.uint64(20)).astype(np.int64) % SKETCH_BITS, minlength=SKETCH_BITS) % 2
                sketches.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
                if len(found):
                    low = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
                    for at in range(0, len(found), 4096):
                        part = found[at : at + 4096, None] * factors
                        low = np.minimum(low, (part ^ (part >> np.uint64(31))).min(axis=0))
                    values.append(((low & ~np.uint64(31)) | number).view(np.int64))
                    bits = ((low >> np.uint64(8)) & np.uint64(15)) << (np.uint64(4) * (number % np.uint64(16)))
                    low_bits.append(np.bitwise_or.reduce(bits[:16]).view(np.int64))
                    high_bits.append(np.bitwise_or.reduce(bits[16:]).view(np.int64))
                else:
                    values.append(None)
                    low_bits.append(0)
                    high_bits.append(0)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_shingles": sizes, "set_key": keys, "signature": values, "low": low_bits, "high": high_bits, "sketch": sketches})

    schema = "doc_id long, n_shingles long, set_key binary, signature array<long>, low long, high long, sketch array<long>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(sign, schema)


def may_agree(one: str, other: str) -> Column:
    """Whether two postings agree in at least ``MATCHES`` coordinates, as far as four bits
    of each tell; true for all that do."""
    differ = F.lit(0)
    for part in ("low", "high"):
        x = F.col(f"{one}.{part}").bitwiseXOR(F.col(f"{other}.{part}"))
        half = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        differ = differ + F.bit_count(half.bitwiseOR(F.shiftrightunsigned(half, 2)).bitwiseAND(F.lit(0x1111111111111111)))
    return COORDINATES - differ >= MATCHES


def may_be_similar(one: str, other: str, percent: int) -> Column:
    """Whether two postings may have ``percent`` of their union in common.

    Such sets differ in at most ``most`` shingles, and neither their sizes nor their
    sketches can differ by more.  In long texts several shingles share a bit; there the
    limit is five standard deviations over what ``most`` random shingles would flip.
    """
    sizes = F.col(f"{one}.n_shingles"), F.col(f"{other}.n_shingles")
    most = F.floor((sizes[0] + sizes[1]) * (100 - percent) / (100 + percent))
    flipped = F.lit(0)
    for i in range(SKETCH_BITS // 64):
        flipped = flipped + F.bit_count(F.col(f"{one}.sketch")[i].bitwiseXOR(F.col(f"{other}.sketch")[i]))
    expected = SKETCH_BITS / 2 * (1 - F.exp(-2 * most / SKETCH_BITS))
    deviation = F.sqrt(SKETCH_BITS / 4 * (1 - F.exp(-4 * most / SKETCH_BITS)))
    return (F.abs(sizes[0] - sizes[1]) <= most) & (flipped <= F.least(most.cast("double"), expected + 5 * deviation))


def postings(nodes: DataFrame) -> DataFrame:
    """``value`` and ``doc`` for the rarest shared values of every node that could have a
    partner.  ``doc`` orders documents by how common their values are, then by id."""
    values = nodes.select("node", F.explode("signature").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    rarest = COORDINATES - MATCHES + 1
    listed = (
        values.join(shared, "value")
        .groupBy("node")
        .agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("shared"), F.sum(F.log("n")).alias("common"))
        .where(F.size("shared") >= MATCHES)
    )
    # The values that nobody shares are the rarest of all and take the first places.
    posted = F.slice("shared", 1, F.greatest(F.lit(0), rarest - (COORDINATES - F.size("shared"))))
    doc = F.struct("common", (-F.col("node")).alias("smaller"), "node", "n_shingles", "low", "high", "sketch")
    return listed.join(nodes.select("node", "n_shingles", "low", "high", "sketch"), "node").select(doc.alias("doc"), F.explode(posted).alias("p")).select("p.value", "doc")


def links(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar enough."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, last, last_set = WordHashes(), None, None
        for batch in batches:
            similar = []
            for one, other in zip(batch["ta"].tolist(), batch["tb"].tolist()):
                if other != last:
                    last, last_set = other, shingle_set(lower_words(other), hashes, shingle_words)
                own = shingle_set(lower_words(one), hashes, shingle_words)
                both = len(np.intersect1d(own, last_set, assume_unique=True))
                similar.append(100 * both >= percent * (len(own) + len(last_set) - both))
            yield batch.loc[similar, ["a", "b"]]

    with_texts = pairs.distinct().join(texts.toDF("a", "ta"), "a").join(texts.toDF("b", "tb"), "b")
    return with_texts.mapInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Documents whose sets have at least ``percent`` of their union in common are linked;
    ``component_id`` is the smallest ``doc_id`` a document is connected with.  Documents
    without words are linked with nothing.  A row without a ``doc_id`` takes no part and
    is kept.  Rows that share a ``doc_id`` should have been made one before; if their
    texts differ, each row gets the component of its own text.
    """
    signed = stored(signatures(docs, shingle_words))
    named = signed.where("doc_id IS NOT NULL AND set_key IS NOT NULL")
    first = F.min(F.struct("doc_id", "n_shingles", "signature", "low", "high", "sketch")).alias("x")
    nodes = stored(named.groupBy("set_key").agg(first).select("set_key", F.col("x.doc_id").alias("node"), "x.*").drop("doc_id"))
    posted = stored(postings(nodes))
    # Only texts that are posted are moved to be compared.
    candidates = posted.select("doc.node").distinct()
    texts = stored(docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("string")).join(candidates, "node", "left_semi"))

    def relabelled(parts: DataFrame) -> DataFrame:
        named = posted.withColumn("node", F.col("doc.node")).join(parts, "node", "left")
        return stored(named.select("value", "doc", F.coalesce("component", "node").alias("component")))

    def may_link(one: str, other: str) -> Column:
        return may_be_similar(one, other, percent) & may_agree(one, other)

    found, held = None, posted.withColumn("component", F.col("doc.node"))
    for turn in range(PIVOT_TURNS):
        # First the likely origin of the copies, then documents drawn by hash.
        draw = F.xxhash64("value", "doc.node", F.lit(turn)) if turn else F.lit(0).cast("long")
        pivots = held.groupBy("value").agg(F.max(F.struct(draw.alias("draw"), "doc", "component")).alias("pivot"))
        pairs = held.join(pivots, "value").where((F.col("component") != F.col("pivot.component")) & may_link("doc", "pivot.doc"))
        new = stored(links(pairs.select(F.col("doc.node").alias("a"), F.col("pivot.doc.node").alias("b")), texts, shingle_words, percent))
        found = found.union(new) if found else new
        if turn and new.isEmpty():
            break
        held = relabelled(components(found))

    main = held.groupBy("value").agg(F.mode("component").alias("main"), F.min("component").alias("least"), F.max("component").alias("most")).where("least != most")
    outside = held.join(main, "value").where("component != main").select("value", F.col("doc").alias("other"), F.col("component").alias("apart"))
    across = held.join(outside, "value").where((F.col("component") != F.col("apart")) & may_link("doc", "other"))
    one, two = F.col("doc.node"), F.col("other.node")
    more = links(across.select(F.greatest(one, two).alias("a"), F.least(one, two).alias("b")), texts, shingle_words, percent)
    parts = components(found.union(more))

    classes = nodes.join(parts, "node", "left").select("set_key", F.coalesce("component", "node").alias("component"))
    component = F.coalesce("component", "doc_id")
    return signed.join(classes, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def keep_one_each(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each group, all columns kept; the smallest ``doc_id``
    stays.  Of rows that share a ``doc_id`` one stays; rows without one all do."""
    (own_id,) = unused_names(docs, "id")
    keep = near_duplicates(docs, **options).where("kept AND doc_id IS NOT NULL").select(F.col("doc_id").alias(own_id)).distinct()
    columns = [F.col(f"`{c}`") for c in docs.columns]
    named = docs.withColumn(own_id, F.col("doc_id").cast("long")).join(keep, own_id).dropDuplicates([own_id]).select(*columns)
    return named.unionByName(docs.where("doc_id IS NULL"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=4)
