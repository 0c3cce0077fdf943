"""Personal data in texts, and the words that give it away; DataFrame functions only.

E-mail addresses, IP addresses, card and phone numbers are found by their form.  Names and
other words have no form of their own, but the corpus tells which of them reveal a person:
a word that stands near one and the same address in unrelated places, and hardly anywhere
else, discloses most of the information in that address.  The share it discloses is

    PMI(word, entity) / IC(entity)

the mutual information of the two over the information content of the entity alone.  It is
1 for a word that never occurs without the entity and about 0 for a common word.  Words
over ``GENERALISE`` are replaced by a general term, words over ``REMOVE`` are removed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparklocale.llm.tables import stored

#: Share of an entity's information from which a word is replaced by a general term, or removed.
GENERALISE, REMOVE = 0.9, 0.97
#: A word must stand near an entity in so many different surroundings.
LEAST_CONTEXTS = 3
#: Words on either side that count as near, and the characters they are looked for in.
NEAR_WORDS, NEAR_CHARS = 5, 120

NO_WORD = r"[^\p{L}\p{M}]+"


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: its pattern and the check that a match has to pass.

    Patterns can't start inside a run that was already tried, so a long run of digits or
    letters is read once, not once from each of its characters.
    """

    name: str
    pattern: str
    passes: callable


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


KINDS = (
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda m: F.lit(True),
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda m: F.forall(F.split(m, r"\."), lambda part: part.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$")),
    ),
    Kind(
        "card",
        r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}(?![\x20-]?[0-9])",
        lambda m: F.call_function("luhn_check", _digits(m)),
    ),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(10, 15)),
)
TERM = len(KINDS)
NAMES = [k.name for k in KINDS] + ["term"]


def words(text: Column) -> Column:
    """Runs of letters, as written: "Rose" may be a name where "rose" isn't."""
    return F.array_remove(F.split(text, NO_WORD), "")


def _near(before: Column, after: Column) -> Column:
    """The words nearest to a match, without other personal data and words cut in half."""
    known = lambda part: words(F.regexp_replace(part, r"\S*[@0-9]\S*", " "))
    left = F.when(F.length(before) > NEAR_CHARS, F.regexp_replace(F.right(before, F.lit(NEAR_CHARS)), r"^\S+", "")).otherwise(before)
    right = F.when(F.length(after) > NEAR_CHARS, F.regexp_replace(F.left(after, F.lit(NEAR_CHARS)), r"\S+$", "")).otherwise(after)
    last = F.reverse(F.slice(F.reverse(known(left)), 1, NEAR_WORDS))
    return F.concat(last, F.slice(known(right), 1, NEAR_WORDS))


def matches(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` and ``found``: all matches by kind, in the order of the text.

    A match knows the characters since the match before it (``gap``), its ``length``,
    whether it is ``valid``, its normalised ``entity`` and the words ``near`` it.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    read = read.withColumns({f"found_{k.name}": F.regexp_extract_all("text", F.lit(k.pattern), F.lit(0)) for k in KINDS})
    read = read.withColumns(
        {f"between_{k.name}": F.when(F.size(f"found_{k.name}") > 0, F.split("text", k.pattern, -1)) for k in KINDS}
    ).drop("text")

    def described(number: int, kind: Kind) -> Column:
        between = F.col(f"between_{kind.name}")
        return F.transform(
            f"found_{kind.name}",
            lambda m, i: F.struct(
                F.lit(number).alias("kind"),
                i.alias("number"),
                F.length(F.get(between, i)).alias("gap"),
                F.length(m).alias("length"),
                kind.passes(m).alias("valid"),
                (F.lower(m) if kind.name == "email" else m if kind.name == "ip" else _digits(m)).alias("entity"),
                _near(F.get(between, i), F.get(between, i + 1)).alias("near"),
            ),
        )

    return read.select("doc_id", "text_key", F.concat(*(described(i, k) for i, k in enumerate(KINDS))).alias("found"))


def revealing_terms(docs: DataFrame, found: DataFrame, generalise: float = GENERALISE, remove: float = REMOVE) -> DataFrame:
    """Words that disclose at least the share ``generalise`` of some entity's information.

    Returns ``term``, its ``disclosure`` and whether it is to be ``removed``.  ``found`` is
    the stored result of ``matches``.  Surroundings whose smallest word hash agrees count
    as one, so copies of a text don't make its words look like evidence.
    """
    entities = found.select(F.explode("found").alias("m")).where("m.valid").select("m.entity", "m.near")
    pairs = entities.select("entity", "near", F.explode(F.array_distinct("near")).alias("term"))
    others = F.transform(F.filter("near", lambda w: w != F.col("term")), lambda w: F.xxhash64(w))
    contexts = pairs.withColumn("context", F.array_min(others)).groupBy("entity", "term", "context").agg(F.count("*").alias("n"))
    together = (
        contexts.groupBy("entity", "term")
        .agg(F.sum("n").alias("n_together"), F.count("context").alias("n_contexts"))
        .where(F.col("n_contexts") >= LEAST_CONTEXTS)
    )
    sizes = entities.groupBy("entity").agg(F.sum(F.size("near")).alias("n_entity"))
    counts = stored(
        docs.select(F.explode(words(F.col("text").cast("string"))).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    )
    total = counts.agg(F.sum("n_term").alias("n_all"))  # one row
    share = F.log(F.col("n_together") * F.col("n_all") / (F.col("n_term") * F.col("n_entity"))) / F.log(F.col("n_all") / F.col("n_entity"))
    return (
        together.join(sizes, "entity")
        .join(counts, "term")
        .join(F.broadcast(total))
        .where(F.col("n_entity") < F.col("n_all"))
        .groupBy("term")
        .agg(F.max(share).alias("disclosure"))
        .where(F.col("disclosure") >= generalise)
        .withColumn("removed", F.col("disclosure") >= remove)
    )


def terms_by_document(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The revealing ``terms`` that each text holds, as ``doc_id``, ``text_key`` and two lists:
    those to generalise and those to remove."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    held = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), F.explode(F.array_distinct(words(text))).alias("term"))
    pick = lambda condition: F.array_sort(F.collect_set(F.when(condition, F.col("term"))))
    return held.join(terms, "term").groupBy("doc_id", "text_key").agg(pick(~F.col("removed")).alias("general"), pick(F.col("removed")).alias("gone"))


def whole_words(terms: Column) -> Column:
    """A pattern for any of ``terms`` standing as a word of its own."""
    return F.concat(F.lit(r"(?<![\p{L}\p{M}])(?:"), F.array_join(terms, "|"), F.lit(r")(?![\p{L}\p{M}])"))


def _same_text(docs: DataFrame, other: DataFrame, how: str) -> DataFrame:
    """Join by id and text; ``other`` has the columns ``other_id`` and ``other_key``."""
    return docs.join(other, F.col("doc_id").eqNullSafe(F.col("other_id")) & (F.col("text_key") == F.col("other_key")), how).drop("other_id", "other_key")


def _named_other(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({"doc_id": "other_id", "text_key": "other_key"})


def find_private(docs: DataFrame) -> DataFrame:
    """One row per document with ``spans``: the kind, start and end (exclusive, in characters)
    of all personal data and revealing terms, by start.

    Also returns ``text_key`` and the number of spans of each kind of personal data.
    Terms inside personal data aren't listed again.  A null text counts as empty, repeated
    rows get equal results, rows without an id are told apart by their text, and columns
    other than ``doc_id`` and ``text`` are left out.
    """
    found = stored(matches(docs))
    terms = stored(revealing_terms(docs, found))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    marked = _same_text(keyed, _named_other(terms_by_document(docs, terms)), "inner").withColumn("pattern", whole_words(F.concat("general", "gone")))
    marked = marked.withColumns({"hits": F.regexp_extract_all("text", F.col("pattern"), F.lit(0)), "between": F.split("text", F.col("pattern"), -1)})
    hits = marked.select(
        "doc_id",
        "text_key",
        F.transform(
            "hits",
            lambda m, i: F.struct(
                F.lit(TERM).alias("kind"), i.alias("number"), F.length(F.get("between", i)).alias("gap"), F.length(m).alias("length"), F.lit(True).alias("valid")
            ),
        ).alias("found"),
    )
    plain = found.where(F.size("found") > 0).select(
        "doc_id", "text_key", F.transform("found", lambda m: F.struct(*(m[c].alias(c) for c in ("kind", "number", "gap", "length", "valid")))).alias("found")
    )
    rows = plain.unionByName(hits).select("doc_id", "text_key", F.explode("found").alias("m")).select("doc_id", "text_key", "m.*")
    rows = rows.dropDuplicates(["doc_id", "text_key", "kind", "number"])
    text_order = Window.partitionBy("doc_id", "text_key", "kind").orderBy("number")
    placed = rows.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(text_order)).where("valid").withColumn("start", F.col("end") - F.col("length"))
    so_far = Window.partitionBy("doc_id", "text_key").orderBy("start", "kind")
    covered = F.max(F.when(F.col("kind") < TERM, F.col("end"))).over(so_far)
    kept = placed.withColumn("covered", F.coalesce(covered, F.lit(0))).where((F.col("kind") < TERM) | (F.col("start") >= F.col("covered")))
    spans = kept.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"))

    def count(kind: int) -> Column:
        return F.size(F.filter("found", lambda m: (m["kind"] == kind) & m["valid"])).cast("long")

    every = found.select("doc_id", "text_key", *(count(i).alias(f"n_{k.name}") for i, k in enumerate(KINDS)))
    return _same_text(every, _named_other(spans), "left").withColumn(
        "spans",
        F.transform(
            F.coalesce("spans", F.array()),
            lambda s: F.struct(F.get(F.array(*map(F.lit, NAMES)), s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
        ),
    )


def _masked(kind: Kind) -> Column:
    """``text`` with its matches, ``_found`` among the parts ``_between``, replaced if they pass."""
    safe = lambda gap, m: F.concat(gap, F.when(kind.passes(m), f"[{kind.name}]").otherwise(F.coalesce(m, F.lit(""))))
    return F.when(F.size("_found") > 0, F.array_join(F.zip_with("_between", "_found", safe), "")).otherwise(F.col("text"))


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with safe texts: personal data is replaced by its kind (``[email]``), revealing
    terms by ``[name]``, and the most revealing ones are removed.

    All columns stay; a null text stays null.
    """
    terms = stored(revealing_terms(docs, stored(matches(docs))))
    held = terms_by_document(docs, terms).select(F.struct("*").alias("_revealing"))
    key = F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))
    whole = docs.select(F.struct("*").alias("_row"), "text", F.col("doc_id").cast("long").alias("_doc"), key.alias("_key"))
    whole = whole.join(held, F.col("_doc").eqNullSafe(F.col("_revealing.doc_id")) & (F.col("_key") == F.col("_revealing.text_key")), "left")
    for column, general in (("gone", ""), ("general", "[name]")):
        listed = F.col(f"_revealing.{column}")
        whole = whole.withColumn("text", F.when(F.size(listed) > 0, F.regexp_replace("text", whole_words(listed), F.lit(general))).otherwise(F.col("text")))
    for kind in KINDS:
        whole = whole.withColumns({"_found": F.regexp_extract_all("text", F.lit(kind.pattern), F.lit(0)), "_between": F.split("text", kind.pattern, -1)})
        whole = whole.withColumn("text", _masked(kind))
    return whole.select(*(F.col("text") if c == "text" else F.col("_row").getField(c).alias(c) for c in docs.columns))


def private_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts, all spans, and a checksum of those found by form."""
    found = find_private(spark.read.parquet(f"{data_dir}/documents.parquet"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"] != NAMES[TERM])
    return found.select(
        "doc_id", *(f"n_{k.name}" for k in KINDS), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans")
    )
