"""Document quality by weak supervision; texts are read by DataFrame functions only.

Each rule votes good (1), bad (-1) or abstains (0).  No labels are needed: expectation-
maximisation weighs the rules by how well each agrees with what the others say, and a
document is kept when its posterior probability of being good reaches a half.  One rule
that fires by mistake therefore doesn't throw a document out.

The model sees documents only through their vote patterns.  There are at most
3 ** (number of rules) of them, so after one pass over the texts the model is estimated
from a table of bounded size, however large the corpus is.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklocale.llm.tables import unused_names
from sparklocale.llm.text import word_array
from sparklocale.session import materialize

#: Frequent function words of English, French, German and Spanish.
FUNCTION_WORDS = (
    "the of and to in is that it for was on with as be at by this from or are an not "
    "de la le et les des en un une du que est dans qui pour par sur pas plus au "
    "der die und das den von zu mit sich ist im dem nicht ein eine als auch auf für "
    "el y los se del las con no su al lo como más pero sus una por"
).split()

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: What the rules' starting rates weigh beside the votes, as a share of all documents.
START_WEIGHT = 0.05


def measures(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts that the rules look at; a null text counts as empty.

    ``n_repeat_words`` counts words that lie in a three-word window found at least twice
    in the text.  Windows are compared by 64-bit hashes and sorted once per text, so a
    very long text costs n log n.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words, runs, order = F.col("_words"), F.col("_runs"), F.col("_order")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = (
        docs.withColumns({"_words": word_array(text), "_lines": lines})
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_lines": F.size("_lines").cast("long"),
                "n_capitals": F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).cast("long"),
                "n_shouts": (F.length(text) - F.length(F.translate(text, "!?", ""))).cast("long"),
                "n_function_words": F.size(F.filter("_words", lambda w: w.isin(FUNCTION_WORDS))).cast("long"),
                "_runs": F.transform(
                    F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0))),
                    lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)),
                ),
            }
        )
        .drop("_words", "_lines")
    )
    # Windows that equal a neighbour in hash order occur more than once; texts without
    # any skip the sort.
    ordered = F.when(
        F.size(F.array_distinct("_runs")) < F.size("_runs"),
        F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    )
    repeated = F.sort_array(
        F.transform(
            F.filter(order, lambda x, k: (F.get(order, k - 1)["h"] == x["h"]) | (F.get(order, k + 1)["h"] == x["h"])),
            lambda x: x["i"],
        )
    )
    at = F.col("_at")
    covered = F.aggregate(
        F.transform(at, lambda p, k: F.when(k == 0, 3).otherwise(F.least(F.lit(3), p - F.get(at, k - 1)))),
        F.lit(0),
        lambda total, x: total + x,
    )
    return (
        counted.withColumn("_order", ordered)
        .drop("_runs")
        .withColumn("_at", repeated)
        .drop("_order")
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
        .drop("_at")
    )


def base_failed() -> Column:
    """Too short to judge, or mostly repetition: such a document goes whatever the rules say."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def votes() -> dict[str, Column]:
    """The rules, over the columns of ``measures``.

    Most rules know one kind of defect, so they vote bad or abstain.  Function words are
    evidence for running prose; a text without them may be in a language that isn't listed,
    so there the rule abstains.
    """
    per_word = lambda name: F.col(name) / F.greatest(F.col("n_words"), F.lit(1))
    letters, lines = F.greatest(F.col("word_chars"), F.lit(1)), F.greatest(F.col("n_lines"), F.lit(1))
    bad = {
        "symbols": per_word("n_symbols") >= 0.1,
        "capitals": F.col("n_capitals") / letters >= 0.25,
        "shouting": per_word("n_shouts") >= 0.2,
        "repetition": per_word("n_repeat_words") >= 0.3,
        "repeated_lines": F.col("n_dup_lines") / lines >= 0.3,
        "word_length": ~per_word("word_chars").between(2, 15),
        "function_words": F.lit(False),
    }
    good = {"function_words": per_word("n_function_words") >= 0.05}
    return {r: F.when(bad[r], -1).when(good.get(r, F.lit(False)), 1).otherwise(0).cast("int") for r in bad}


@dataclass(frozen=True)
class RuleModel:
    """Share of good documents, and each rule's habits: how often it votes bad, abstains and
    votes good on good documents (``on_good``) and on bad ones (``on_bad``)."""

    prior: float
    on_good: dict[str, tuple[float, float, float]]
    on_bad: dict[str, tuple[float, float, float]]

    def posterior(self) -> Column:
        """Probability that a document with these votes is good: 1 if no rule votes bad.

        Abstaining never counts against a document, as a rule may not know its language.
        """
        log_odds, objected = F.lit(math.log(self.prior / (1 - self.prior))), F.lit(False)
        for r in self.on_good:
            bad, none, good = (math.log(g / b) for g, b in zip(self.on_good[r], self.on_bad[r]))
            log_odds = log_odds + F.when(F.col(r) == 1, good).when(F.col(r) == -1, bad).otherwise(max(0.0, none))
            objected = objected | (F.col(r) == -1)
        return F.when(objected, 1 / (1 + F.exp(-log_odds))).otherwise(1.0)


def estimate(votes: np.ndarray, n: np.ndarray, rules: list[str], most_rounds: int = 5_000) -> RuleModel:
    """The model of ``n`` documents with each row of ``votes``, by expectation-maximisation
    until nothing changes.

    Documents that no rule votes against are known to be good.  They anchor the good class,
    so it can't drift off when many others are flagged.  Rules start as better than chance
    and must stay so; the starting values count as a few more documents, so a rule that
    rarely votes still says something.
    """
    # Only a rule that has good votes can split its other documents in two.
    praises = (votes == 1).any(axis=0)[:, None]
    start_good, start_bad = np.where(praises, [0.02, 0.28, 0.7], [0.02, 0.97, 0.01]), np.where(praises, [0.3, 0.5, 0.2], [0.3, 0.692, 0.008])
    prior, on_good, on_bad = 0.8, start_good, start_bad
    outcome = np.stack([votes == v for v in (-1, 0, 1)], axis=2).astype(float)
    anchored = ~(votes == -1).any(axis=1)
    trust = START_WEIGHT * n.sum()
    for _ in range(most_rounds if n.sum() else 0):
        log_odds = math.log(prior / (1 - prior)) + (outcome * np.log(on_good / on_bad)).sum(axis=(1, 2))
        good = np.where(anchored, 1.0, 1 / (1 + np.exp(-np.clip(log_odds, -500, 500))))
        rates = lambda w, start: (np.einsum("p,prv->rv", w, outcome) + trust * start) / (w.sum() + trust)
        last, on_good, on_bad = (prior, on_good, on_bad), rates(n * good, start_good), rates(n * (1 - good), start_bad)
        down = np.minimum(np.maximum(on_bad[:, 0], 1.2 * on_good[:, 0]), (1 + on_good[:, 0]) / 2)
        up = np.minimum(np.minimum(on_bad[:, 2], on_good[:, 2] / 1.2), (1 - down) * 0.999)
        on_bad = np.stack([down, 1 - down - up, up], axis=1)
        prior = min(0.98, max(0.02, float((n * good).sum() / n.sum())))
        if all(np.allclose(x, y, rtol=0, atol=1e-8) for x, y in zip(last, (prior, on_good, on_bad))):
            break
    named = lambda rates: {r: tuple(map(float, x)) for r, x in zip(rules, rates)}
    return RuleModel(prior, named(on_good), named(on_bad))


def fit(voted: DataFrame, rules: list[str]) -> RuleModel:
    """The model of all documents' votes, from how often each pattern of votes occurs."""
    patterns = voted.groupBy(*rules).agg(F.count("*").alias("n")).orderBy(*rules).collect()
    table = np.array([[*p] for p in patterns], dtype=float).reshape(-1, len(rules) + 1)
    return estimate(table[:, :-1], table[:, -1], rules)


def judge(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, votes, ``quality`` (posterior) and ``kept``.

    Takes ``doc_id`` and ``text``; other columns are left out, repeated rows are judged
    alike and a null text fails as too short.
    """
    rules = votes()
    seen = materialize(measures(docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))).drop("text").withColumns(rules))
    model = fit(seen.where(~base_failed()), list(rules))
    return (
        seen.withColumn("quality", model.posterior())
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns; rows are matched by id and text."""
    own_id, own_key = unused_names(docs, "id", "key")
    good = judge(docs).where("kept").select(F.col("doc_id").alias(own_id), F.col("text_key").alias(own_key)).distinct()
    return docs.join(good, F.col(own_id).eqNullSafe(F.col("doc_id")) & (F.col(own_key) == F.xxhash64("text")), "left_semi")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's word, symbol and repetition counts and whether it is kept."""
    return judge(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )
