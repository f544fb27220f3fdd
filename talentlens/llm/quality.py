"""A quality score for documents, learned from labelled ones.

Random indexing gives words their vectors: every word has a fixed random index
vector, and a word's own vector is the sum of those of its neighbours over the
whole corpus. Words are hashed to a fixed number of buckets, so the table of
vectors has one size whatever the corpus. A document is the mean of its words'
vectors. A network with one hidden layer turns that into a score, and a
temperature fitted on labels it has not seen makes the score a probability.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlens.llm.corpus import id_and_text, read_documents

BUCKETS = 1 << 14
DIMENSIONS = 64
BUCKETS_PER_ROW = 256  # of the vector table, as it is summed up

TASK_GROUPS = 16  # whose tables are summed up apart, so that more machines can share that work

# Labelled documents the network is fitted on, at most: those whose id hashes lowest.
MAX_EXAMPLES = 20_000
HIDDEN = 32
EPOCHS = 30

# A document is predicted to be good from this probability on.
GOOD_SCORE = 0.3

_WORDS = re.compile(rb"[A-Za-z\x80-\xff]+|[0-9]+|[^\sA-Za-z0-9\x80-\xff]+")
_CHUNK = 1 << 16


class _Buckets(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 300_000:
            self.clear()
        self[word] = bucket = zlib.crc32(word) % BUCKETS
        return bucket


@lru_cache(maxsize=1)
def _buckets() -> _Buckets:
    return _Buckets()


def word_buckets(text: bytes) -> np.ndarray:
    """The buckets of a UTF-8 text's words; runs of digits and of signs are words too."""
    words = _WORDS.findall(text)
    return np.fromiter(map(_buckets().__getitem__, words), np.int64, len(words))


def index_places() -> np.ndarray:
    """For each bucket the places of +1, +1, -1, -1 in its index vector."""
    return np.random.default_rng(7).random((BUCKETS, DIMENSIONS)).argsort(axis=1)[:, :4]


def add_neighbours(sums: np.ndarray, words: np.ndarray, places: np.ndarray) -> None:
    """Add to each word's vector in ``sums`` the index vectors of the words beside it."""
    for own, other in ((words[:-1], words[1:]), (words[1:], words[:-1])):
        for i, sign in enumerate((1, 1, -1, -1)):
            sums += sign * np.bincount(own * DIMENSIONS + places[other, i], minlength=sums.size)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Vectors of length 1 for all buckets, from every neighbouring pair of words.

    A task adds up its documents and returns one table. The tables are added up
    by their rows, first within groups of tasks and then over all, and only the sum
    reaches the driver.
    """
    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places, sums = index_places(), np.zeros(BUCKETS * DIMENSIONS, np.int64)
        held, size = [], 0
        for batch in batches:
            for text in batch["text"]:
                words = word_buckets(text)
                for at in range(0, len(words), 16 * _CHUNK):
                    held.append(words[at:at + 16 * _CHUNK])
                    size += len(held[-1])
                    if size >= 16 * _CHUNK:
                        add_neighbours(sums, np.concatenate(held), places)
                        held, size = [], 0
        if held:
            add_neighbours(sums, np.concatenate(held), places)
        yield rows_of(sums)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, data in zip(batch["row"], batch["sums"]):
                total[row] = total.get(row, 0) + np.frombuffer(data, np.int64)
        yield pd.DataFrame({"row": [*total], "sums": [s.tobytes() for s in total.values()]})

    def rows_of(sums: np.ndarray) -> pd.DataFrame:
        rows = sums.reshape(-1, BUCKETS_PER_ROW * DIMENSIONS)
        return pd.DataFrame({"row": range(len(rows)), "sums": [r.tobytes() for r in rows]})

    texts = id_and_text(docs).select(F.col("text").cast("binary").alias("text"))
    tables = texts.mapInPandas(gather, "row int, sums binary").withColumn("tasks", F.spark_partition_id() % TASK_GROUPS)
    for keys in (["row", "tasks"], ["row"]):
        tables = tables.repartition(*keys).mapInPandas(add_up, "row int, sums binary")
    vectors = np.zeros((BUCKETS // BUCKETS_PER_ROW, BUCKETS_PER_ROW * DIMENSIONS), np.float32)
    for row in tables.toLocalIterator():
        vectors[row["row"]] = np.frombuffer(row["sums"], np.int64)
    vectors = vectors.reshape(BUCKETS, DIMENSIONS)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def document_vector(text: bytes, vectors: np.ndarray) -> np.ndarray:
    """The mean of the words' vectors, its length, and the number of words.

    The length tells repeated words from varied ones.
    """
    words = word_buckets(text)
    total = np.zeros(DIMENSIONS)
    for at in range(0, len(words), _CHUNK):
        total += vectors[words[at:at + _CHUNK]].sum(axis=0)
    mean = total / max(1, len(words))
    return np.concatenate([mean, [np.linalg.norm(mean), np.log1p(len(words))]])


@dataclass
class Network:
    """Two layers on standardized inputs; ``temperature`` divides the output."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def output(self, inputs: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.maximum((inputs - self.centre) / self.scale @ w1 + b1, 0) @ w2 + b2

    def probability(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.output(inputs) / self.temperature, -50, 50)))


def fit_network(inputs: np.ndarray, labels: np.ndarray, seed: int = 1) -> Network:
    """Fit on four fifths of the examples and the temperature on the rest."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(labels))
    held, used = order[:len(order) // 5], order[len(order) // 5:]
    x, y = inputs[used], labels[used]
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    x = (x - centre) / scale
    w = [rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
         rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    mean, square, step = [np.zeros_like(p) for p in w], [np.zeros_like(p) for p in w], 0
    for _ in range(EPOCHS):
        for at in np.array_split(rng.permutation(len(y)), max(1, len(y) // 64)):
            hidden = np.maximum(x[at] @ w[0] + w[1], 0)
            error = (1 / (1 + np.exp(-np.clip(hidden @ w[2] + w[3], -50, 50))) - y[at]) / len(at)
            back = np.outer(error, w[2]) * (hidden > 0)
            gradients = [x[at].T @ back + 1e-4 * w[0], back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]
            step += 1
            for p, g, m, s in zip(w, gradients, mean, square):  # Adam
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= 0.003 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    network = Network(centre, scale, w)
    if len(held):
        out, truth = network.output(inputs[held]), labels[held]

        def loss(temperature: float) -> float:
            return float(np.mean(np.logaddexp(0, out / temperature) - truth * out / temperature))

        network.temperature = min(np.geomspace(0.5, 10, 60), key=loss)
    return network


@dataclass
class QualityModel:
    vectors: np.ndarray
    network: Network | None
    share_good: float  # of the labels; the score when they are all alike

    def score(self, texts: list[bytes]) -> np.ndarray:
        if self.network is None:
            return np.full(len(texts), self.share_good)
        if not texts:
            return np.empty(0)
        return self.network.probability(np.stack([document_vector(text, self.vectors) for text in texts]))


def fit_quality(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> QualityModel:
    """Learn from ``labels`` (``doc_id, quality`` 0 or 1) what good documents look like.

    The word vectors cover all ``docs``. The network sees at most
    ``max_examples`` labelled ones. Labels that are null or lack a document are
    passed over; of several for one document the highest counts. With labels of
    one kind only, or none, every score is their mean, or 0.5.
    """
    vectors = word_vectors(docs)
    chosen = (labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples))
    table = docs.sparkSession.sparkContext.broadcast(vectors)

    @F.pandas_udf("array<double>")
    def vector(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([document_vector(text, table.value) for text in texts], dtype=object)

    rows = (id_and_text(docs).join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "quality", vector(F.col("text").cast("binary")).alias("vector")).toPandas()
            .sort_values("doc_id"))
    good = rows["quality"].to_numpy(float)
    if len(set(good)) < 2:
        return QualityModel(vectors, None, float(good.mean()) if len(good) else 0.5)
    return QualityModel(vectors, fit_network(np.stack(rows["vector"]), good), float(good.mean()))


def quality_score(spark: SparkSession, model: QualityModel) -> Column:
    """The probability that ``text`` is good; null and empty texts are scored like any other."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.score(texts.tolist()), dtype=float)

    return score(F.coalesce("text", F.lit("")).cast("binary"))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: one in five, by a hash of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def _fitted(docs: DataFrame, tables_dir: str) -> QualityModel:
    labels = docs.sparkSession.read.parquet(f"{tables_dir}/labels.parquet")
    return fit_quality(docs, labels.where(~held_out(F.col("doc_id"))))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score and whether its label was held out from training."""
    docs = read_documents(spark, tables_dir)
    scored = docs.select("doc_id", quality_score(spark, _fitted(docs, tables_dir)).alias("score"))
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def keep_good_documents(docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` without those predicted to be of low quality, columns unchanged."""
    return docs.where(quality_score(docs.sparkSession, _fitted(docs, tables_dir)) >= GOOD_SCORE)
