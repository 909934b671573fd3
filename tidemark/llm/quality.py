"""A quality classifier on averaged subword vectors, with a softmax output.

Every word stands for hashed features: itself and its character n-grams. Each
feature has a learned vector; a text is the average over its words. Training is
stochastic gradient descent in numpy on a bounded sample of labelled texts,
whose features the executors compute. Scoring covers whole texts: the output is
linear in the average, so each distinct word is worked out once per worker.
"""

from __future__ import annotations

import operator
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import fold, labelled_sample, read_table, whole_text

BUCKETS = 1 << 16
DIMENSIONS = 8
#: Weights of a text's features are stored in half precision, this many times as large.
SCALE = 1024
NGRAMS = (3, 4, 5)
#: Most labelled texts the classifier learns from.
MAX_TRAINING_ROWS = 3000
EPOCHS = 6
RATE = 0.5
THRESHOLD = 0.7
#: Words a worker remembers before it starts anew.
REMEMBERED = 300_000
#: Longer words hardly recur and are not remembered.
REMEMBERED_CHARS = 64
#: Characters whose n-grams are hashed at once.
BULK = 1 << 20
#: Texts scored at once.
BLOCK = 500
#: Stands for a word that repeats the one before it.
AGAIN = "\x00again"


def features(words: list[str]) -> tuple[Iterator[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Hashed features of many words, in bulks of word numbers and buckets, and how many each word has.

    A word's features are itself and all its character n-grams, its ends marked.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    ends = np.cumsum(sizes)

    def bulks() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        whole = (xxhash.xxh32_intdigest(w) % BUCKETS for w in words)
        yield np.arange(len(words)), np.fromiter(whole, np.int64, len(words))
        marked = f"<{'><'.join(words)}>"
        for start in range(0, int(sizes.sum()), BULK):
            stop = min(start + BULK, len(marked))
            # The last n-grams of a bulk reach into the next one.
            codes = np.frombuffer(marked[start : stop + max(NGRAMS) - 1].encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
            first, last = np.searchsorted(ends, [start, stop - 1], side="right")
            own = np.diff(np.r_[start, np.minimum(ends[first : last + 1], stop)])
            owner = np.repeat(np.arange(first, last + 1), own)
            left = ends[owner] - np.arange(start, stop)  # characters from here to the word's end
            for n in NGRAMS:
                inside = np.flatnonzero(left >= n)
                mixed = np.full(len(inside), n, np.uint64)
                for step in range(n):
                    mixed = (mixed ^ codes[inside + step]) * np.uint64(0x9E3779B97F4A7C15)
                yield owner[inside], (mixed >> np.uint64(48)).astype(np.int64)

    return bulks(), 1 + sum(np.maximum(sizes - n + 1, 0) for n in NGRAMS)


def words_and_repeats(text: str) -> tuple[list[str], int]:
    words = text.split()
    return words, sum(map(operator.eq, words, words[1:]))


def text_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A text's average over its words, as buckets and weights that add up to ``SCALE``."""
    words, repeats = words_and_repeats(text)
    counts = Counter(words) + Counter({AGAIN: repeats})
    found, own = features(list(counts))
    share = np.fromiter(counts.values(), float, len(counts)) / own
    weights = sum(np.bincount(bucket, share[number], minlength=BUCKETS) for number, bucket in found)
    found = np.flatnonzero(weights)
    return found.astype(np.uint16), (SCALE * weights[found] / (len(words) + repeats or 1)).astype(np.float16)


class QualityModel:
    """The trained classifier, reduced to what scoring needs: a weight per feature and a bias."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights.astype(np.float32), float(bias)

    @classmethod
    def train(cls, rows: list[tuple[np.ndarray, np.ndarray, int]], seed: int = 7) -> QualityModel:
        """Feature vectors and softmax layer, by gradient descent one text at a time."""
        dice = np.random.default_rng(seed)
        vectors = dice.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
        layer, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
        steps = EPOCHS * len(rows)
        for step in range(steps):
            if step % len(rows) == 0:
                order = dice.permutation(len(rows))
            found, weights, label = rows[order[step % len(rows)]]
            rate = RATE * (1 - step / steps)
            weights = weights.astype(np.float32) / SCALE
            average = weights @ vectors[found]
            logits = average @ layer + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[label] -= 1
            back = layer @ error
            layer -= rate * np.outer(average, error)
            bias -= rate * error
            # Each vector moves by its share of the average; the factor makes up for shares being small.
            vectors[found] -= rate * 20 * np.outer(weights, back)
        return cls(vectors @ (layer[:, 1] - layer[:, 0]), bias[1] - bias[0])

    def parts(self, words: list[str]) -> np.ndarray:
        """Each word's part of the output: the mean weight of its features."""
        found, own = features(words)
        return sum(np.bincount(number, self.weights[bucket], minlength=len(words)) for number, bucket in found) / own

    def scores(self, texts: list[str], known: dict[str, float]) -> list[float]:
        """The chance that each text is good; ``known`` keeps the words' parts for later calls."""
        found = [words_and_repeats(t) for t in texts]
        if len(known) > REMEMBERED:
            known.clear()
        new = list({AGAIN}.union(*(w for w, _ in found)).difference(known))
        known.update(zip(new, self.parts(new).tolist() if new else ()))
        means = [(sum(map(known.__getitem__, w)) + n * known[AGAIN]) / (len(w) + n or 1) for w, n in found]
        for word in new:
            if len(word) > REMEMBERED_CHARS:
                del known[word]
        return (1 / (1 + np.exp(-(self.bias + np.array(means))))).tolist()


def train_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """The classifier of ``labels.quality``, learnt from at most ``max_rows`` labelled texts."""

    @F.pandas_udf("buckets binary, weights binary")
    def featurise(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([[a.tobytes() for a in text_features(t)] for t in texts], columns=["buckets", "weights"])

    rows = labelled_sample(docs, labels, "quality", max_rows).select("label", featurise("text").alias("f"))
    found = sorted((r.label > 0, r.f.buckets, r.f.weights) for r in rows.toLocalIterator())
    rows = [(np.frombuffer(b, np.uint16), np.frombuffer(w, np.float16), int(y)) for y, b, w in found]
    return QualityModel.train(rows) if rows else QualityModel(np.zeros(BUCKETS), 0.0)


def quality_score(spark: SparkSession, model: QualityModel, text: Column) -> Column:
    """The chance, from 0 to 1, that a whole text is good.

    A null text counts as empty. An empty text gets what the bias alone says.
    Without training rows every text scores 0.5.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, float] = {}
        for texts in batches:
            parts = [shared.value.scores(texts.iloc[i : i + BLOCK].tolist(), known) for i in range(0, len(texts), BLOCK)]
            yield pd.Series([x for p in parts for x in p], dtype="float64")

    return score(whole_text(text))


def quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, with the fold that training never saw marked."""
    docs = read_table(spark, tables, "documents")
    model = train_quality(docs, read_table(spark, tables, "labels"))
    return docs.select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), quality_score(spark, model, F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
