"""Document quality from random-indexing word vectors and a small network.

Random indexing gives every word a fixed sparse random signature.  A word's
vector is the sum of its neighbours' signatures over the whole corpus, so
words used alike get like vectors without a matrix that grows with the
vocabulary.  A document is the mean and the spread of its words' vectors; a
two-layer network turns them into a probability, calibrated by a temperature.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsurvey.llm.corpus_sum import corpus_sum
from fieldsurvey.llm.network import TwoLayerNetwork, softmax
from fieldsurvey.llm.text_hash import CASED_CODES, slices, token_hashes

#: Word slots and the length of their vectors; rare words may share a slot.
SLOTS, WIDTH = 1 << 15, 32
#: Labelled documents that the network learns from at most.
LABELLED = 20_000


def _slots(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(49)).astype(np.int64)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """One vector of length 1 per word slot, from the two words on each side of every word."""

    def count(texts: pa.Array) -> np.ndarray:
        tokens, at = token_hashes(texts, CASED_CODES)
        row, slot, cells, signs = np.repeat(np.arange(len(texts)), np.diff(at)), _slots(tokens) * WIDTH, [], []
        for shift in (np.uint64(0), np.uint64(6)):
            entry = ((tokens >> shift) & np.uint64(WIDTH - 1)).astype(np.int64)
            sign = 1.0 - 2.0 * ((tokens >> (shift + np.uint64(5))) & np.uint64(1)).astype(np.float64)
            for gap in (1, 2):
                near = np.flatnonzero(row[gap:] == row[:-gap])
                cells += [slot[near] + entry[near + gap], slot[near + gap] + entry[near]]
                signs += [sign[near + gap], sign[near]]
        return np.bincount(np.concatenate(cells), np.concatenate(signs), minlength=SLOTS * WIDTH)

    vectors = corpus_sum(docs, count, SLOTS * WIDTH).reshape(SLOTS, WIDTH)
    return (vectors / np.maximum(np.sqrt((vectors ** 2).sum(1, keepdims=True)), 1e-9)).astype(np.float32)


def _pooled(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Mean and standard deviation of the word vectors of every text; zeros for no words."""
    out = np.zeros((len(texts), 2 * WIDTH), np.float32)
    for part in slices([pa.record_batch([texts], ["text"])], "text", 1 << 18):
        tokens, at = token_hashes(part.column(0), CASED_CODES)
        full = np.flatnonzero(np.diff(at))
        if len(full):
            words, number = vectors[_slots(tokens)], np.diff(at)[full, None]
            mean = np.add.reduceat(words, at[full]) / number
            power = np.add.reduceat(words ** 2, at[full]) / number
            rows = full + _pooled_row(texts, part)
            out[rows] = np.hstack([mean, np.sqrt(np.maximum(power - mean ** 2, 0))])
    return out


def _pooled_row(texts: pa.Array, part: pa.RecordBatch) -> int:
    return part.column(0).offset - texts.offset


class QualityModel:
    """Word vectors, the network over them and its temperature."""

    def __init__(self, vectors: np.ndarray, inputs: np.ndarray, labels: np.ndarray) -> None:
        self.vectors, self.network, self.temperature = vectors, None, 1.0
        self.share = (labels.sum() + 1) / (len(labels) + 2)
        fit = np.arange(len(labels)) % 5 > 0
        if len(set(labels[fit])) < 2:
            return
        self.network = TwoLayerNetwork(inputs[fit], np.stack([1 - labels[fit], labels[fit]], 1))
        rest, own = self.network.logits(inputs[~fit]), labels[~fit].astype(int)
        if len(own):
            loss = lambda t: -np.log(softmax(rest / t)[np.arange(len(own)), own] + 1e-9).mean()
            self.temperature = min(np.geomspace(0.5, 5, 47), key=loss)

    def score(self, texts: pa.Array) -> np.ndarray:
        if self.network is None:
            return np.full(len(texts), self.share)
        return softmax(self.network.logits(_pooled(self.vectors, texts)) / self.temperature)[:, 1].astype(np.float64)


def quality_score(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED) -> Column:
    """A column expression over ``text``: the probability that a document is good.

    ``labels`` has ``doc_id`` and ``label`` (1 good, 0 bad) of the documents to
    learn from; of more than ``labelled`` rows, those with the smallest hash of
    the id are taken.  Rows with a null id or label teach nothing, contradicting
    rows of one id count each.  Word vectors cover all of ``docs``.  Null and
    empty texts are scored as texts without words; without labels of both
    kinds every score is the smoothed share of good ones.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    vectors = word_vectors(docs)
    sent = spark.sparkContext.broadcast(vectors)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            inputs = [row.tobytes() for row in _pooled(sent.value, part.column("text"))]
            yield pa.record_batch({"doc_id": part.column("doc_id"), "label": part.column("label"), "inputs": inputs})

    chosen = (
        labels.select(F.col("doc_id").cast("long"), F.col("label").cast("double")).dropna()
        .orderBy(F.xxhash64("doc_id"), "label").limit(labelled)
    )
    rows = (
        docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id")
        .mapInArrow(pool, "doc_id long, label double, inputs binary").toPandas().sort_values(["doc_id", "label"])
    )
    inputs = np.frombuffer(b"".join(rows["inputs"]), np.float32).reshape(-1, 2 * WIDTH)
    order = np.random.default_rng(0).permutation(len(rows))
    model = spark.sparkContext.broadcast(QualityModel(vectors, inputs[order], rows["label"].to_numpy()[order]))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.value.score(texts))

    return score("text")
