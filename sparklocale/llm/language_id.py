"""Language identification with character n-gram models.

Each language has an interpolated Kneser-Ney model of the characters within words.  All
models together are a few sorted arrays of n-gram hashes with one probability per
language.  A text goes to the language whose model needs the fewest bits per character.
The models are fitted on a bounded number of documents per language, so they are small
enough to travel with the scoring tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklocale.llm.text import in_chunks, mix

ORDER = 4
DISCOUNT = 0.75
#: Documents of each language that the models are fitted on, in expectation.
LEARN_FROM = 1_500
UNKNOWN = "und"
START, END = "\x02", "\x03"
_LETTERS = re.compile(r"[^\W\d_]+")


def _hash(chars: np.ndarray, n: int) -> np.ndarray:
    """One hash for the ``n`` characters up to each position; ``chars`` has uint64 code points."""
    h = np.full(len(chars), np.uint64(n))
    for back in range(n):
        shifted = np.concatenate([np.zeros(back, np.uint64), chars[: len(chars) - back]]) if back else chars
        h = mix(h) + shifted
    return mix(h)


@dataclass
class LanguageModels:
    """For each order, sorted n-gram hashes with log2 probabilities, and sorted context
    hashes with the log2 weight of backing off; one column per language."""

    languages: list[str]
    grams: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)
    contexts: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)
    floor: np.ndarray | None = None
    #: Bits per character beyond which a text is none of the languages.
    limit: np.ndarray | None = None
    #: How fast a lead in bits per character turns into certainty.
    sharpness: float = 40.0

    @staticmethod
    def _find(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(table[0], keys), len(table[0]) - 1)
        return at, table[0][at] == keys

    def bits(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits that each language needs for each word with its end mark, and its characters."""
        joined = "".join(f"{START * (ORDER - 1)}{w}{END}" for w in words)
        chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.uint64)
        ends = np.cumsum([len(w) + ORDER for w in words])
        scored = np.flatnonzero(chars != ord(START))
        total = np.zeros((len(scored), len(self.languages)))
        left = np.arange(len(scored))
        for n in range(ORDER, 0, -1):
            at, hit = self._find(self.grams[n], _hash(chars, n)[scored[left]])
            total[left[hit]] += self.grams[n][1][at[hit]]
            left = left[~hit]
            if not len(left):
                break
            if n > 1:
                at, known = self._find(self.contexts[n], _hash(chars, n - 1)[scored[left] - 1])
                total[left[known]] += self.contexts[n][1][at[known]]
            else:
                total[left] += self.floor
        starts = np.concatenate([[0], np.searchsorted(scored, ends[:-1])])
        return -np.add.reduceat(total, starts, axis=0), np.array([len(w) + 1 for w in words])

    def per_character(self, texts: list[str | None]) -> np.ndarray:
        """Bits per character of each text and language; NaN where there is no letter.
        Each distinct word is scored once."""
        words = [_LETTERS.findall(t.lower()) if t else [] for t in texts]
        counts = np.array([len(w) for w in words])
        out = np.full((len(texts), len(self.languages)), np.nan)
        if counts.sum():
            codes, distinct = pd.factorize(np.array([w for part in words for w in part], dtype=object))
            bits, chars = self.bits(list(distinct))
            letters = np.array([any(c.isalpha() for c in w) for w in distinct])
            bits, chars = bits * letters[:, None], chars * letters
            some = counts > 0
            starts = (np.cumsum(counts) - counts)[some]
            with np.errstate(invalid="ignore", divide="ignore"):
                out[some] = np.add.reduceat(bits[codes], starts, axis=0) / np.add.reduceat(chars[codes], starts)[:, None]
        return out


def _kneser_ney(counts: pd.DataFrame, languages: list[str]) -> LanguageModels:
    """Models from the counts of full-length n-grams (``lang``, ``gram``, ``n``).

    The full order uses counts; lower orders count in how many different contexts an
    n-gram occurs.  Each order passes what it discounts on to the next lower one.
    """
    models = LanguageModels(languages)
    column = {name: i for i, name in enumerate(languages)}
    level = {ORDER: counts.assign(lang=counts["lang"].map(column))}
    for n in range(ORDER - 1, 0, -1):
        shorter = level[n + 1].assign(gram=level[n + 1]["gram"].str[1:])
        level[n] = shorter.groupby(["lang", "gram"], as_index=False).agg(n=("gram", "size"))
    alphabet = level[1]["gram"].nunique() + 1
    models.floor = np.full(len(languages), -np.log2(alphabet))
    lower: dict[str, np.ndarray] = {}
    keys = lambda grams, n: _hash(np.frombuffer("".join(grams).encode("utf-32-le"), np.uint32).astype(np.uint64), n)[n - 1 :: n]
    for n in range(1, ORDER + 1):
        table = level[n].assign(context=level[n]["gram"].str[:-1])
        contexts = table.groupby(["context", "lang"]).agg(total=("n", "sum"), kinds=("n", "size")).reset_index()
        names = contexts["context"].unique()
        row = {c: i for i, c in enumerate(names)}
        total, back = np.ones((len(names), len(languages))), np.ones((len(names), len(languages)))
        at = contexts["context"].map(row).to_numpy(), contexts["lang"].to_numpy()
        total[at] = contexts["total"]
        back[at] = DISCOUNT * contexts["kinds"] / contexts["total"]
        grams = table["gram"].unique()
        place = {g: i for i, g in enumerate(grams)}
        below = np.stack([lower[g[1:]] for g in grams]) if n > 1 else np.full((len(grams), len(languages)), 1 / alphabet)
        of = np.array([row[g[:-1]] for g in grams])
        chance = back[of] * below
        at = table["gram"].map(place).to_numpy(), table["lang"].to_numpy()
        chance[at] += (table["n"].to_numpy() - DISCOUNT) / total[of[at[0]], at[1]]
        lower = dict(zip(grams, chance))
        order = np.argsort(h := keys(grams, n))
        models.grams[n] = h[order], np.log2(chance[order])
        if n > 1:
            order = np.argsort(h := keys(names, n - 1))
            models.contexts[n] = h[order], np.log2(back[order])
        else:
            models.floor = models.floor + np.log2(back[0])
    return models


def fit(labelled: DataFrame, learn_from: int = LEARN_FROM) -> LanguageModels | None:
    """Models of every ``lang`` among ``labelled`` documents; None when there are none.

    About ``learn_from`` documents of each language are read.  A tenth of them also serves
    to calibrate certainty and the limit beyond which a text is rejected.
    """
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, learn_from / n))])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1e6
    sample = known.withColumn("drawn", drawn / share[F.col("lang")]).where("drawn < 1")
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)")))
    words = sample.select("lang", word.alias("word")).groupBy("lang", "word").count()
    padded = F.concat(F.lit(START * (ORDER - 1)), "word", F.lit(END))
    gram = F.explode(F.transform(F.sequence(F.lit(1), F.length("word") + 1), lambda i: F.substring(padded, i, F.lit(ORDER))))
    counts = words.select("lang", "count", gram.alias("gram")).groupBy("lang", "gram").agg(F.sum("count").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    if not languages:
        return None
    models = _kneser_ney(counts, languages)

    tenth = sample.where("drawn < 0.1").select("lang", "text")

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"lang": batch["lang"], "bits": list(models.per_character(batch["text"].tolist()))})

    seen = tenth.mapInPandas(measure, "lang string, bits array<double>").toPandas()
    seen = seen[seen["lang"].isin(languages) & seen["bits"].map(lambda b: bool(np.isfinite(b).all()))]
    models.limit = np.full(len(languages), np.inf)
    if len(seen):
        bits, truth = np.stack(seen["bits"].tolist()), seen["lang"].map(languages.index).to_numpy()
        own = bits[np.arange(len(bits)), truth]
        for i in range(len(languages)):
            if (truth == i).any():
                models.limit[i] = own[truth == i].mean() + 4 * own[truth == i].std() + 0.1
        certain = lambda s: -np.mean(np.log(_shares(bits, s)[np.arange(len(bits)), truth] * 0.999 + 0.001 / len(languages)))
        models.sharpness = min((2.0**e for e in range(0, 8)), key=certain)
    return models


def _shares(bits: np.ndarray, sharpness: float) -> np.ndarray:
    weight = np.exp2(-sharpness * (bits - bits.min(axis=1, keepdims=True)))
    return weight / weight.sum(axis=1, keepdims=True)


def predict(docs: DataFrame, models: LanguageModels | None) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``reliable`` of every row.

    A text without a letter, or any text when nothing was learned, is ``und`` with score
    0.  ``score`` is the calibrated share of the winning language; ``reliable`` is false
    when the text needs more bits per character than that language's own texts do.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in in_chunks(texts):
                out = pd.DataFrame({"doc_id": batch["doc_id"].iloc[a:b].astype("Int64"), "lang_pred": UNKNOWN, "score": 0.0, "reliable": False})
                if models:
                    bits = models.per_character(texts[a:b])
                    some = np.isfinite(bits).all(axis=1)
                    if some.any():
                        best = bits[some].argmin(axis=1)
                        out.loc[some, "lang_pred"] = np.array(models.languages, dtype=object)[best]
                        out.loc[some, "score"] = _shares(bits[some], models.sharpness).max(axis=1)
                        out.loc[some, "reliable"] = bits[some].min(axis=1) <= models.limit[best]
                yield out

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(score, "doc_id long, lang_pred string, score double, reliable boolean")


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part that is kept for evaluation; null ids don't."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    apart = held_out(4, 2)
    return predict(docs, fit(docs.where(~apart))).select("doc_id", apart.alias("held_out"), "lang_pred", "score", "reliable")
