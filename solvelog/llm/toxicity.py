"""Score texts for toxicity with logistic regression over hashed word n-grams and skip-grams.

Features are the words, word pairs and pairs with one word between them that a text contains, and
the beginnings of its words (for inflected forms), hashed into 2**20 places. The model is trained with FTRL-proximal: every place has a learning rate
of its own, and the L1 term leaves most weights at exactly zero. What remains is small enough to
send to every task. Training reads a bounded sample of labelled rows; scoring reads every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvelog.llm.tables import few_rows_at_once, releasing
from solvelog.llm.words import joined, mixed, word_hashes
from solvelog.sources.tables import read_table

BITS = 20
#: About so many labelled rows are used for training, chosen by the hash of their ids.
TRAINING_ROWS = 20_000
REJECT_FROM = 0.7
#: Bytes in the beginning of a word.
BEGINNING = 4
PASSES = 8
ALPHA, BETA, L1, L2 = 1.0, 1.0, 8.0, 0.0
#: Place of the constant term, which is never dropped.
CONSTANT = 1 << BITS


def text_features(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Places of all features of all texts in a row (with repeats), and the text that each is from."""
    words, counts = word_hashes(texts)
    kinds = [joined(words, counts, places) for places in ((0,), (0, 1), (0, 2))]
    kinds.append((mixed(word_hashes(texts, beginning=BEGINNING)[0]), counts))
    places = np.concatenate([hashes >> np.uint64(64 - BITS) for hashes, _ in kinds]).astype(np.int64)
    return places, np.concatenate([np.repeat(np.arange(len(texts)), n) for _, n in kinds])


def train_ftrl(rows: list[np.ndarray], labels: np.ndarray, passes: int = PASSES) -> np.ndarray:
    """Weights from rows of distinct feature places, visited in the given order."""
    z, n = np.zeros(CONSTANT + 1), np.zeros(CONSTANT + 1)
    bound = np.full(CONSTANT + 1, L1)
    bound[CONSTANT] = 0

    def weights(at) -> np.ndarray:
        pull = np.sign(z[at]) * bound[at] - z[at]
        return np.where(np.abs(z[at]) > bound[at], pull / ((BETA + np.sqrt(n[at])) / ALPHA + L2), 0.0)

    for _ in range(passes):
        for row, label in zip(rows, labels):
            at = np.append(row, CONSTANT)
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            grown = n[at] + slope * slope
            z[at] += slope - (np.sqrt(grown) - np.sqrt(n[at])) / ALPHA * w
            n[at] = grown
    return weights(slice(None))


def train_toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> np.ndarray:
    """docs(doc_id, text), labels(doc_id, toxic) -> weights.

    Rows without a label are left out. Without any labelled row all weights are zero, which scores
    every text 0.5.
    """
    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    part = min(1.0, training_rows / max(1, known.count()))
    order = F.xxhash64("doc_id", F.lit("training order"))
    chosen = known.where(F.pmod(order, F.lit(1 << 20)) < int(part * (1 << 20)))
    rows = docs.join(chosen, "doc_id").select(order.alias("order"), "toxic", F.col("text").cast("binary").alias("text"))

    @releasing
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                places, owner = text_features(part.column(2).to_pylist())
                own = [np.unique(places[owner == k]).astype("<i4").tobytes() for k in range(part.num_rows)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(own, pa.binary())], ["order", "toxic", "places"]
                )

    @releasing
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, toxic = [], []
        for batch in batches:
            places += [np.frombuffer(x, "<i4") for x in batch.column(2).to_pylist()]
            toxic += batch.column(1).to_pylist()
        weights = train_ftrl(places, np.array(toxic))
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], ["place", "weight"])

    sample = rows.mapInArrow(features, "order long, toxic int, places binary")
    model = sample.repartition(1).sortWithinPartitions("order", "toxic").mapInArrow(train, "place long, weight double")
    with few_rows_at_once(docs.sparkSession, 500):
        found = model.toPandas()  # at most 2**20 weights
    weights = np.zeros(CONSTANT + 1)
    weights[found["place"]] = found["weight"]
    return weights


def score_toxicity(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """docs(doc_id, text, ...) with score, from 0 to 1. Null and empty texts get the constant term's
    score. Other columns stay; a column named score is replaced. Only texts go to Python, and only scores
    come back."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    @releasing
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = shared.value
        for batch in texts:
            scores = []
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                places, owner = text_features(part.cast(pa.binary()).to_pylist())
                matters = weights[places] != 0
                once = np.unique(np.stack([owner[matters], places[matters]], 1), axis=0)  # each feature counts once
                sums = weights[CONSTANT] + np.bincount(once[:, 0], weights[once[:, 1]], len(part))
                scores.append(1 / (1 + np.exp(-np.clip(sums, -35, 35))))
            yield pa.array(np.concatenate(scores) if scores else [], pa.float64())

    return docs.select(*[docs[name] for name in docs.columns if name != "score"], score("text").alias("score"))


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept away from training, to measure the model on."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, from a model that never saw the held-out ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    weights = train_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    scored = score_toxicity(docs.select("doc_id", "text"), weights)
    predicted = (F.col("score") >= REJECT_FROM).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)
