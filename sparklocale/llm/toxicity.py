"""Toxic spans and document scores from a linear-chain conditional random field.

Only whole documents are labelled.  Words and word beginnings that are far more common in
toxic documents than chance allows mark tokens there as toxic, and a two-tag chain is
trained on those labelled tokens.  Forward-backward marginals then give each token its
probability in context; a document's score comes from the expected number of toxic
tokens, calibrated on the documents' labels.

The model is fitted on a bounded sample and has one weight per marker, so it travels with
the scoring tasks.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklocale.llm.language_id import held_out
from sparklocale.llm.text import in_chunks

#: Toxic documents that the model is fitted on, in expectation, and clean ones.
TOXIC_SAMPLE, CLEAN_SAMPLE = 1_200, 2_400
PREFIXES = (4, 5, 6)
#: Tokens beside a marker within which the chain is worked out; further off, what a marker
#: still adds is below 0.1 %.
REACH = 8
_LETTERS = re.compile(r"[^\W\d_]+")
SPANS = "array<struct<start: long, length: long, probability: double>>"


def features(word: str) -> list[str]:
    """The word itself and its beginnings (marked by a dash)."""
    return [word, *(f"{word[:n]}-" for n in PREFIXES if len(word) >= n)]


@dataclass
class ToxicChain:
    """Weights of a chain with tags clean (0) and toxic (1).

    ``weights`` raise a token's log-odds of being toxic, ``bias`` holds for all tokens and
    ``step`` scores each pair of neighbouring tags.
    """

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -6.0
    step: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    #: Log-odds of a toxic document: offset and slope over the log of the expected count.
    offset: float = 0.0
    slope: float = 1.0

    def emission(self, word: str) -> float:
        return sum(self.weights.get(f, 0.0) for f in features(word)) if self.weights else 0.0

    def marginals(self, emissions: np.ndarray) -> np.ndarray:
        """Probability that each token of a run is toxic; ``emissions`` may hold several
        runs of equal length, one in each row."""
        scores = np.zeros((*emissions.shape, 2))
        scores[..., 1] = emissions + self.bias
        n = emissions.shape[-1]
        forward, backward = np.zeros_like(scores), np.zeros_like(scores)
        forward[..., 0, :] = scores[..., 0, :]
        for t in range(1, n):
            forward[..., t, :] = scores[..., t, :] + np.logaddexp(forward[..., t - 1, :1] + self.step[0], forward[..., t - 1, 1:] + self.step[1])
        for t in range(n - 2, -1, -1):
            after = scores[..., t + 1, :] + backward[..., t + 1, :]
            backward[..., t, :] = np.logaddexp(after[..., :1] + self.step[:, 0], after[..., 1:] + self.step[:, 1])
        both = forward + backward
        return 1 / (1 + np.exp(np.clip(both[..., 0] - both[..., 1], -500, 500)))

    def tag(self, text: str | None, emissions: np.ndarray) -> tuple[float, list[tuple[int, int, float]]]:
        """The expected number of toxic words of a text, and its toxic spans.
        ``emissions`` has one value for each word."""
        marked = np.flatnonzero(emissions)
        if not len(marked):
            return 0.0, []
        expected, toxic = 0.0, {}
        for run in np.split(marked, np.flatnonzero(np.diff(marked) > 2 * REACH) + 1):
            start = max(0, run[0] - REACH)
            chance = self.marginals(emissions[start : run[-1] + REACH + 1])
            expected += float(chance.sum())
            toxic |= {start + i: float(chance[i]) for i in np.flatnonzero(chance >= 0.5).tolist()}
        if not toxic:
            return expected, []
        spans: list[tuple[int, int, float]] = []
        last = -2
        for i, word in enumerate(_LETTERS.finditer(text)):
            if i in toxic:
                if i == last + 1:
                    start, _, chance = spans.pop()
                    spans.append((start, word.end() - start, max(chance, toxic[i])))
                else:
                    spans.append((word.start(), word.end() - word.start(), toxic[i]))
                last = i
        return expected, spans

    def probability(self, expected: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.offset + self.slope * np.log(np.asarray(expected) + 1e-3), -30, 30)))


def markers(toxic: list[set[str]], clean: list[set[str]]) -> set[str]:
    """Features whose share of toxic documents can't be chance, given how many there are."""
    bad, good = Counter(f for d in toxic for f in d), Counter(f for d in clean for f in d)
    base = len(toxic) / max(1, len(toxic) + len(clean))
    found = set()
    for f, n in bad.items():
        if n < 3:
            continue
        share = n / (n + good[f])
        # Log of the chance of such a share at the base rate, by the Chernoff bound.
        unlikely = n * math.log(share / base) + (good[f] * math.log((1 - share) / (1 - base)) if good[f] else 0.0)
        if share > 0.8 and unlikely > math.log(len(bad)) + 3:
            found.add(f)
    return found


def train(toxic: list[list[str]], clean: list[list[str]], rounds: int = 150, window: int = 11) -> ToxicChain:
    """Fit a chain to the words of toxic and of clean documents, in windows around all
    their markers."""
    chain = ToxicChain()
    marks = markers([{f for w in set(d) for f in features(w)} for d in toxic], [{f for w in set(d) for f in features(w)} for d in clean])
    if not marks:
        return chain
    names = {f: i + 1 for i, f in enumerate(sorted(marks))}
    width = 1 + len(PREFIXES)
    ids, tags = [], []
    for docs, label in ((toxic, 1), (clean, 0)):
        for words in docs:
            hits = [[names[f] for f in features(w) if f in names] for w in words]
            at = [i for i, h in enumerate(hits) if h] or [len(words) // 2]
            for i in at:
                near = [hits[j] if 0 <= j < len(hits) else [] for j in range(i - window // 2, i + window // 2 + 1)]
                ids.append([(h + [0] * width)[:width] for h in near])
                tags.append([label if h else 0 for h in near])
    ids, tags = np.array(ids), np.array(tags)
    weights, moment, speed = (np.zeros(len(names) + 6) for _ in range(3))
    weights[-5], n = -3.0, len(names) + 1
    observed = np.array([((tags[:, :-1] == a) & (tags[:, 1:] == b)).sum() for a in (0, 1) for b in (0, 1)])
    for t in range(1, rounds + 1):
        weights[0] = 0
        chain.bias, chain.step = float(weights[n]), weights[n + 1 :].reshape(2, 2)
        emissions = weights[ids].sum(axis=2)
        chance = chain.marginals(emissions)
        miss = tags - chance
        slope = np.zeros_like(weights)
        slope[:n] = np.bincount(ids.ravel(), np.repeat(miss.ravel(), width), minlength=n)
        slope[n] = miss.sum()
        slope[n + 1 :] = observed - _expected_steps(chain, emissions)
        slope -= 0.1 * weights
        moment, speed = 0.9 * moment + 0.1 * slope, 0.99 * speed + 0.01 * slope**2
        weights += 0.1 * (moment / (1 - 0.9**t)) / (np.sqrt(speed / (1 - 0.99**t)) + 1e-8)
    chain.weights = {f: float(weights[i]) for f, i in names.items()}
    expected = np.array([_count(chain, d) for d in [*toxic, *clean]])
    x, y = np.log(expected + 1e-3), np.repeat([1.0, 0.0], [len(toxic), len(clean)])
    for _ in range(50):  # Newton steps of a logistic regression, slightly regularised
        p = 1 / (1 + np.exp(-np.clip(chain.offset + chain.slope * x, -30, 30)))
        w, design = p * (1 - p) + 1e-6, np.stack([np.ones_like(x), x])
        delta = np.linalg.solve((design * w) @ design.T + np.eye(2) * 0.1, design @ (y - p) - 0.1 * np.array([chain.offset, chain.slope]))
        chain.offset, chain.slope = chain.offset + float(delta[0]), chain.slope + float(delta[1])
    return chain


def _count(chain: ToxicChain, words: list[str]) -> float:
    emissions = np.array([chain.emission(w) for w in words])
    marked = np.flatnonzero(emissions)
    runs = np.split(marked, np.flatnonzero(np.diff(marked) > 2 * REACH) + 1) if len(marked) else []
    return sum(float(chain.marginals(emissions[max(0, r[0] - REACH) : r[-1] + REACH + 1]).sum()) for r in runs)


def _expected_steps(chain: ToxicChain, emissions: np.ndarray) -> np.ndarray:
    """Expected number of each pair of neighbouring tags, over all runs."""
    scores = np.stack([np.zeros_like(emissions), emissions + chain.bias], axis=-1)
    n = emissions.shape[1]
    forward, backward = [scores[:, 0]], [np.zeros_like(scores[:, 0])]
    for t in range(1, n):
        forward.append(scores[:, t] + np.logaddexp(forward[-1][:, :1] + chain.step[0], forward[-1][:, 1:] + chain.step[1]))
    for t in range(n - 1, 0, -1):
        after = scores[:, t] + backward[-1]
        backward.append(np.logaddexp(after[:, :1] + chain.step[:, 0], after[:, 1:] + chain.step[:, 1]))
    total = np.logaddexp(forward[-1][:, 0], forward[-1][:, 1])
    out = np.zeros(4)
    for t in range(1, n):
        pair = forward[t - 1][:, :, None] + chain.step + (scores[:, t] + backward[n - 1 - t])[:, None, :]
        out += np.exp(pair - total[:, None, None]).sum(axis=0).ravel()
    return out


def draw(labels: DataFrame, toxic_sample: int = TOXIC_SAMPLE, clean_sample: int = CLEAN_SAMPLE) -> DataFrame:
    """Labels (``doc_id``, ``toxic``) of about as many documents of each kind as asked for.

    The choice depends on the ids alone, so no text is read for it and reruns agree.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", "toxic")
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = lambda kind, most: min(1.0, most / max(1, sizes.get(kind, 0)))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6
    return known.where(drawn < F.when(F.col("toxic") == 1, share(1, toxic_sample)).otherwise(share(0, clean_sample)))


def fit(labelled: DataFrame) -> ToxicChain:
    """A chain from documents with ``text`` and ``toxic`` (0 or 1), a sample as ``draw`` gives."""
    sample = labelled.where("text IS NOT NULL AND toxic IN (0, 1)").select("text", "toxic").toPandas()
    words = sample["text"].map(lambda t: [w.lower() for w in _LETTERS.findall(t)])
    return train(words[sample["toxic"] == 1].tolist(), words[sample["toxic"] == 0].tolist())


def score_documents(docs: DataFrame, chain: ToxicChain) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and the toxic ``spans`` of every row, by characters.

    Null and empty texts get the score of a text without any toxic token.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in in_chunks(texts):
                words = [_LETTERS.findall(t) if t else [] for t in texts[a:b]]
                codes, distinct = pd.factorize(np.array([w for part in words for w in part], dtype=object))
                emissions = np.array([chain.emission(w.lower()) for w in distinct] or [0.0])[codes]
                tagged = [chain.tag(t, e) for t, e in zip(texts[a:b], np.split(emissions, np.cumsum([len(w) for w in words])[:-1]))]
                spans = [[{"start": s, "length": n, "probability": p} for s, n, p in found] for _, found in tagged]
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[a:b].astype("Int64"), "score": chain.probability([e for e, _ in tagged]), "spans": pd.Series(spans, index=batch.index[a:b], dtype=object)})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(score, f"doc_id long, score double, spans {SPANS}")


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """The toxicity of every document, learned from the labels of two thirds of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    apart = held_out(3, 1)
    sample = draw(spark.read.parquet(f"{data_dir}/labels.parquet").where(~apart))  # its size is bounded
    chain = fit(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return score_documents(docs, chain).select("doc_id", apart.alias("held_out"), "score", predicted, "spans")
