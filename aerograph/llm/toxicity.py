"""Toxicity scores from a linear classifier on character n-grams.

A text is the shares that its character n-grams (of UTF-8 bytes, A-Z in lower
case, hashed into a table of fixed size) have in it. Naive Bayes weighs each
n-gram by the logarithm of how much more often toxic texts hold it than others;
a logistic regression is then fitted on the shares scaled by these ratios. Scoring
adds up one table entry per character of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph.llm.arrowtext import flat, lower, slices
from aerograph.llm.tables import schema_with

NGRAM = 5
TABLE_BITS = 20
# texts of each class that the classifier is fitted on
FIT_ROWS = 1_500


@dataclass
class Classifier:
    weights: np.ndarray  # by hashed n-gram
    bias: float


def hashed_ngrams(data: np.ndarray) -> np.ndarray:
    """Table places of the n-grams that begin at each byte (the last ones run past the end and are not for use)."""
    data = np.append(lower(data), np.zeros(NGRAM, np.uint8)).astype(np.uint32)
    code = np.zeros(len(data) - NGRAM, np.uint32)
    for i in range(NGRAM):
        code = code * np.uint32(0x9E3779B1) + data[i:len(code) + i]
    return (code ^ (code >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(32 - TABLE_BITS)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct n-grams of each text with their shares."""
    for batch in batches:
        for start, end in slices(batch.column("text")):
            part = batch.slice(start, end - start)
            data, bounds = flat(part.column("text"))
            places = hashed_ngrams(data)
            found = [np.unique(places[a:max(a, b - NGRAM + 1)], return_counts=True) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [part.column("toxic"), pa.array([p.astype(np.int32) for p, _ in found], pa.list_(pa.int32())),
                 pa.array([(n / max(1, n.sum())).astype(np.float32) for _, n in found], pa.list_(pa.float32()))],
                ["toxic", "places", "shares"])


def fit(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS, steps: int = 250) -> Classifier:
    """Fit on labelled texts: at most ``rows`` of each class, those with the smallest hashes of ``doc_id``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); other values and ids without a text are passed over. Without
    texts of both classes the score of every text is the share of toxic labels.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    rate = known.agg(F.avg("toxic")).first()[0] or 0.0
    chosen = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for k in (0, 1)]
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("toxic", "text")
    told = texts.mapInArrow(_count, "toxic int, places array<int>, shares array<float>").toArrow().combine_chunks()

    toxic = told["toxic"].to_numpy().astype(float)
    odds = np.log(max(rate, 1e-6) / max(1 - rate, 1e-6))
    if not 0 < toxic.sum() < len(toxic):
        return Classifier(np.zeros(1 << TABLE_BITS, np.float32), float(odds))
    sizes = told["places"].combine_chunks().value_lengths().to_numpy()
    used, place = np.unique(told["places"].combine_chunks().flatten().to_numpy(), return_inverse=True)
    share = told["shares"].combine_chunks().flatten().to_numpy().astype(np.float64)
    row = np.repeat(np.arange(len(toxic)), sizes)
    held = [1 + np.bincount(place, toxic[row] == k, len(used)) for k in (0, 1)]
    ratio = np.log(held[1] / held[1].sum()) - np.log(held[0] / held[0].sum())
    share *= ratio[place]

    # full-batch Adam on the logistic loss with a little weight decay
    weights, bias, scale = np.ones(len(used)), 0.0, 20.0
    mean, square = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for step in range(1, steps + 1):
        z = scale * np.bincount(row, share * weights[place], len(toxic)) + bias
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - toxic) / len(toxic)
        slope = np.append(scale * np.bincount(place, share * error[row], len(used)) + 1e-6 * weights, error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    table = np.zeros(1 << TABLE_BITS, np.float32)
    table[used] = scale * ratio * weights
    # both classes were drawn alike; the labels say how common each is
    return Classifier(table, float(bias + odds - np.log(toxic.mean() / (1 - toxic.mean()))))


def score(docs: DataFrame, model: Classifier, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Score every whole text: the columns in ``keep`` and ``score`` from 0 to 1, higher when toxic is likelier.

    Null, empty and very short texts hold no n-gram and get the score of a text that says nothing either way.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)  # a table of fixed size

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = sent.value.weights, sent.value.bias
        for batch in batches:
            for start, end in slices(batch.column("_text")):
                part = batch.slice(start, end - start)
                data, bounds = flat(part.column("_text"))
                total = np.append(0.0, np.cumsum(weights[hashed_ngrams(data)], dtype=np.float64))
                last = np.maximum(bounds[1:] - NGRAM + 1, bounds[:-1])
                z = (total[last] - total[bounds[:-1]]) / np.maximum(last - bounds[:-1], 1) + bias
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(1 / (1 + np.exp(-np.clip(z, -500, 500))))], [*part.schema.names[:-1], "score"])

    chosen = docs.select(*keep, docs["text"].alias("_text"))
    return chosen.mapInArrow(scored, schema_with(chosen.drop("_text"), "score double"))
