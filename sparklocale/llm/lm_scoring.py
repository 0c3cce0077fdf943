"""Log-probabilities of whole texts under a word model counted over the corpus.

The model is a weighted backoff automaton.  A state is the word just read, or the root.  A
word pair seen in training is an arc with the pair's smoothed probability; any other word
follows the failure arc, which costs the state's backoff weight, to the root, whose arcs
are the single words.  One pass from left to right carries the state and adds up weights.

The counts grow with the corpus, so no task ever holds the whole model.  Documents are
dealt into blocks of a fixed size.  Each block sends its distinct words and pairs, with
their counts, to the buckets of their hashes; the buckets add up all blocks and answer
each with the totals of what it asked for.  From those the block builds the part of the
automaton that its own texts can reach.  Frequent words are summed within a block first,
so no bucket is hot.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklocale.llm.language_id import held_out
from sparklocale.llm.text import WordHashes, lower_words, mix

#: Taken from each word's count and given to unseen words.
DISCOUNT = 0.75
#: How many observations of a state the single-word model weighs as much as.
BACKOFF = 100.0
BLOCK_BYTES = 24_000_000
END, START = np.uint64(2), np.uint64(4)
ONE = np.uint64(1)


@dataclass
class Grams:
    """The tokens of some texts in a row, each text closed by an end mark.

    ``keys`` are the distinct hashes, even for words and odd for pairs; ``word``, ``pair``
    and ``state`` are each token's places in it.  The state before a text is its start.
    """

    keys: np.ndarray
    word: np.ndarray
    pair: np.ndarray
    state: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: list[str | None]) -> Grams:
        hashes, tokens, lengths = WordHashes(), [], []
        for text in texts:
            words = lower_words(text)
            tokens.append(np.append(hashes.of(words) & ~ONE, END))
            lengths.append(len(words) + 1)
        word = np.concatenate(tokens) if tokens else np.empty(0, np.uint64)
        starts = np.cumsum(lengths) - lengths
        state = np.roll(word, 1)
        state[starts] = START
        pair = mix(mix(state) + word) | ONE
        keys, at = np.unique(np.concatenate([word, pair, state[starts]]), return_inverse=True)
        n = len(word)
        states = np.roll(at[:n], 1)
        states[starts] = at[2 * n :]
        return cls(keys, at[:n], at[n : 2 * n], states, np.repeat(np.arange(len(texts)), lengths))

    def counts(self, learn: np.ndarray) -> np.ndarray:
        """How often each key occurs in the texts to learn from."""
        use = learn[self.text]
        first = np.append(True, self.text[1:] != self.text[:-1])[: len(self.text)] & use
        seen = np.concatenate([self.word[use], self.pair[use], self.state[first]])
        return np.bincount(seen, minlength=len(self.keys))


@dataclass
class BackoffAutomaton:
    """The states and arcs that one block of texts can reach.

    ``arc`` has the log10 weight of each word pair seen in training (NaN if unseen),
    ``root`` that of each word from the root, ``failure`` that of leaving each state.
    """

    arc: np.ndarray
    root: np.ndarray
    failure: np.ndarray

    @classmethod
    def build(cls, grams: Grams, totals: np.ndarray, tokens: int, distinct: int) -> BackoffAutomaton:
        """From the corpus totals of ``grams.keys``; ``distinct`` counts the words known."""
        seen = totals.astype(float)
        # Without training texts every word is the one unknown word.
        single = np.where(seen > 0, seen - DISCOUNT, DISCOUNT * distinct) / tokens if tokens else np.ones(len(seen))
        leave = BACKOFF / (seen + BACKOFF)
        pair, at = np.full(len(seen), np.nan), grams.pair
        known = seen[at] > 0
        pair[at[known]] = ((seen[at] + BACKOFF * single[grams.word]) / (seen[grams.state] + BACKOFF))[known]
        return cls(np.log10(pair), np.log10(single), np.log10(leave))

    def walk(self, grams: Grams, texts: int) -> np.ndarray:
        """Each text's weight: the state moves one word on with every token read."""
        by_arc = self.arc[grams.pair]
        step = np.where(np.isnan(by_arc), self.failure[grams.state] + self.root[grams.word], by_arc)
        return np.bincount(grams.text, step, minlength=texts)


def _in_buckets(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    """Which part of the sorted keys belongs to which of equal ranges of hashes."""
    edges = np.array([(b << 64) // buckets for b in range(1, buckets)], dtype=np.uint64)
    cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
    return ((b, slice(x, y)) for b, (x, y) in enumerate(zip(cuts, cuts[1:])) if y > x)


def corpus_size(docs: DataFrame, buckets: int) -> tuple[int, int]:
    """Tokens and distinct tokens of all texts, end marks included."""

    def distinct(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, found, tokens = WordHashes(), [np.empty(0, np.uint64)], 0
        for batch in batches:
            for text in batch["text"].tolist():
                words = lower_words(text)
                found.append(np.append(hashes.of(words) & ~ONE, END))
                tokens += len(words) + 1
                if sum(map(len, found[-200:])) > 2_000_000 or len(found) > 5_000:
                    found = [np.unique(np.concatenate(found))]
        keys = np.unique(np.concatenate(found))
        yield pd.DataFrame([(b, tokens if not i else 0, keys[part].tobytes()) for i, (b, part) in enumerate(_in_buckets(keys, buckets))], columns=["bucket", "tokens", "keys"])

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        keys = np.unique(np.concatenate([np.frombuffer(k, np.uint64) for k in rows["keys"]]))
        return pd.DataFrame({"tokens": [int(rows["tokens"].sum())], "kinds": [len(keys)]})

    sent = docs.select("text").mapInPandas(distinct, "bucket int, tokens long, keys binary")
    got = sent.groupBy("bucket").applyInPandas(count, "tokens long, kinds long").agg(F.sum("tokens"), F.sum("kinds")).first()
    return got[0] or 0, got[1] or 0


def score_texts(docs: DataFrame, learn: Column, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Each row's log10 probability, learned from the rows where ``learn`` holds.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (single
    words with one added to each count) and ``score``.  A null text is an empty one: its
    end mark alone.  Words that training never saw count as one unknown word.
    """
    whole = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(learn, F.lit(False)).alias("learn"))
    size = whole.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    tokens, distinct = corpus_size(whole.where("learn"), blocks)
    dealt = whole.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))

    def ask(rows: pd.DataFrame) -> pd.DataFrame:
        grams = Grams.of(rows["text"].tolist())
        counts = grams.counts(rows["learn"].to_numpy(bool)).astype("<u4")
        sent = [(int(rows["block"].iloc[0]), b, grams.keys[part].tobytes(), zlib.compress(counts[part].tobytes(), 1)) for b, part in _in_buckets(grams.keys, blocks)]
        return pd.DataFrame(sent, columns=["block", "bucket", "keys", "counts"])

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        keys = [np.frombuffer(k, np.uint64) for k in rows["keys"]]
        every, at = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.concatenate([np.frombuffer(zlib.decompress(c), "<u4") for c in rows["counts"]])
        totals = np.bincount(at, counts, minlength=len(every)).astype("<u8")[at]
        ends = np.cumsum([len(k) for k in keys])[:-1]
        return pd.DataFrame({"block": rows["block"], "bucket": rows["bucket"], "totals": [zlib.compress(t.tobytes(), 1) for t in np.split(totals, ends)]})

    def score(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        grams = Grams.of(rows["text"].tolist())
        totals = np.frombuffer(b"".join(map(zlib.decompress, answers.sort_values("bucket")["totals"])), "<u8")
        automaton = BackoffAutomaton.build(grams, totals, tokens, distinct)
        seen = totals[grams.word]
        sums = lambda values: np.bincount(grams.text, values, minlength=len(rows))
        return pd.DataFrame(
            {
                "doc_id": rows["doc_id"].astype("Int64"),
                "n_tokens": sums(np.ones(len(seen))).astype("int64"),
                "n_known": sums(seen > 0).astype("int64"),
                "train_tokens": tokens,
                "base_score": sums(np.log10((seen + 1.0) / (tokens + distinct + 1))),
                "score": automaton.walk(grams, len(rows)),
            }
        )

    asked = dealt.groupBy("block").applyInPandas(ask, "block long, bucket int, keys binary, counts binary")
    answered = asked.groupBy("bucket").applyInPandas(answer, "block long, bucket int, totals binary")
    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return dealt.groupBy("block").cogroup(answered.groupBy("block")).applyInPandas(score, schema)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log-probability of every document, learned from six sevenths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    apart = held_out(7, 2)
    return score_texts(docs, ~apart).select("doc_id", apart.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
