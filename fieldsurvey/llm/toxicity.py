"""Toxic documents by non-negative positive-unlabelled learning.

Moderators confirm toxic texts, but nobody lists all the harmless ones.  The
classifier is therefore trained on confirmed examples and on texts of unknown
kind: the risk of taking unlabelled texts for harmless is corrected by the
share of toxic ones among them, and never allowed to fall below zero, which
keeps the model from learning single examples by heart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsurvey.llm.corpus_sum import corpus_sum
from fieldsurvey.llm.text_hash import WORD_CODES, slices, token_hashes

#: Word slots that are counted.
SLOTS = 1 << 18
#: How strongly the weight of a word is held down that a single confirmed text has.
RESTRAINT = 3e-4
#: Confirmed and unlabelled documents that it learns from at most.
CONFIRMED, UNLABELLED = 10_000, 30_000


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word slots of every text, with their rows."""
    tokens, at = token_hashes(texts, WORD_CODES, letters_only=True)
    rows = np.repeat(np.arange(len(texts)), np.diff(at))
    return np.divmod(np.unique(rows * SLOTS + (tokens >> np.uint64(46)).astype(np.int64)), SLOTS)


def _documents_with_word(docs: DataFrame) -> np.ndarray:
    return corpus_sum(docs, lambda texts: np.bincount(_words(texts)[1], minlength=SLOTS), SLOTS)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class ToxicityModel:
    """A linear classifier over the words that stand out in confirmed texts."""

    def __init__(self, chosen: np.ndarray, known: list[np.ndarray], unknown: list[np.ndarray], prior: float, restraint: np.ndarray) -> None:
        self.place = np.full(SLOTS, -1, np.int64)
        self.place[chosen] = np.arange(len(chosen))
        self.weights, self.bias = np.zeros(len(chosen)), float(np.log(prior / (1 - prior)))
        if not known or not unknown:
            return
        groups = []
        for texts in (known, unknown):
            groups.append((np.concatenate(texts).astype(np.int64), np.repeat(np.arange(len(texts)), [len(t) for t in texts]), len(texts)))
        slopes, first, second = np.zeros(len(chosen) + 1), 0.0, 0.0
        for step in range(1, 601):
            (p_words, p_rows, p_n), (u_words, u_rows, u_n) = groups
            p = _sigmoid(np.bincount(p_rows, self.weights[p_words], p_n) + self.bias)
            u = _sigmoid(np.bincount(u_rows, self.weights[u_words], u_n) + self.bias)
            harmless = -np.log(1 - u + 1e-12).mean() + prior * np.log(1 - p + 1e-12).mean()
            if harmless >= 0:
                p_slope, u_slope = (-prior * (1 - p) - prior * p) / p_n, u / u_n
            else:
                p_slope, u_slope = prior * p / p_n, -u / u_n
            slopes[:-1] = np.bincount(p_words, p_slope[p_rows], len(chosen)) + np.bincount(u_words, u_slope[u_rows], len(chosen)) + restraint * self.weights
            slopes[-1] = p_slope.sum() + u_slope.sum()
            first = first + 0.1 * (slopes - first)
            second = second + 0.001 * (slopes ** 2 - second)
            move = 0.05 * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
            self.weights, self.bias = self.weights - move[:-1], self.bias - move[-1]

    def score(self, texts: pa.Array) -> np.ndarray:
        rows, words = _words(texts)
        place = self.place[words]
        kept = place >= 0
        return _sigmoid(np.bincount(rows[kept], self.weights[place[kept]], len(texts)) + self.bias)


def toxicity_score(docs: DataFrame, labels: DataFrame, confirmed: int = CONFIRMED, unlabelled: int = UNLABELLED) -> Column:
    """A column expression over ``text``: the probability that a document is toxic.

    ``labels`` has ``doc_id`` and ``label`` of the documents to learn from: 1 is
    a confirmed toxic text; the share of 1 is taken for the share of toxic
    texts in the corpus, and rows with 0 serve for nothing else.  Of more than
    ``confirmed`` toxic and ``unlabelled`` other documents, those with the
    smallest hash of the id are learnt from; word counts cover all of ``docs``.
    Null labels and ids teach nothing.  Null and empty texts are scored as
    texts without words; without confirmed texts every score is the share.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    labels = labels.select(F.col("doc_id").cast("long"), F.col("label").cast("double")).dropna()
    seen = labels.agg(F.sum("label").alias("toxic"), F.count("*").alias("all")).first()
    prior = min(max(((seen["toxic"] or 0) + 1) / (seen["all"] + 2), 0.001), 0.5)
    by_hash = lambda df, n: df.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    known = docs.join(F.broadcast(by_hash(labels.where("label = 1"), confirmed)), "doc_id").select("text", F.lit(1).alias("known"))
    unknown = docs.join(F.broadcast(by_hash(docs.dropna(subset=["doc_id"]), unlabelled)), "doc_id").select("text", F.lit(0).alias("known"))

    everywhere, toxic = _documents_with_word(docs), _documents_with_word(known)
    share, usual = toxic / max(known.count(), 1), (everywhere + 1) / max(docs.count(), 1)
    # Words of which at least half the documents are toxic, by the shares of both.
    telling = (toxic >= 3) & (prior * share >= 0.5 * usual)
    chosen = np.flatnonzero(telling)

    def inputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            rows, words = _words(part.column("text"))
            place = np.minimum(np.searchsorted(chosen, words), max(len(chosen) - 1, 0))
            kept = chosen[place] == words if len(chosen) else np.zeros(len(words), bool)
            cuts = np.searchsorted(rows[kept], np.arange(part.num_rows + 1))
            own = place[kept].astype(np.int32)
            yield pa.record_batch({"known": part.column("known"), "words": [own[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]})

    rows = known.union(unknown).mapInArrow(inputs, "known int, words binary").toPandas()
    words = [np.frombuffer(w, np.int32) for w in rows["words"]]
    model = spark.sparkContext.broadcast(ToxicityModel(
        chosen, [w for w, k in zip(words, rows["known"]) if k], [w for w, k in zip(words, rows["known"]) if not k], prior, RESTRAINT / toxic[chosen]
    ))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = [model.value.score(part.column(0)) for part in slices([pa.record_batch([texts], ["text"])], "text")]
        return pa.array(np.concatenate(out) if out else np.zeros(0))

    return score("text")
