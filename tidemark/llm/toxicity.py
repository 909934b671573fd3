"""Toxic sentences by a subsequence string kernel and a support vector machine.

The kernel compares whole sentences by the subsequences of five characters they
share. A subsequence may skip characters, at a lower weight, and may run on from
one word to the next. So an insult with inserted or left-out letters stays close to
the insult, and the order of words counts. Subsequences that toxic and clean texts
hold about equally often are left out of the kernel. The machine is trained on
Nyström features, the kernel's values against a set of landmark sentences.

Labels say only that a document is toxic, not where. Training therefore learns from
the sentence that speaks most for it in each toxic document, and picks again after
each fit. A text's score is that of its strongest sentence.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import cut, fold, labelled_sample, read_table, whole_text

CHARACTERS = 5
MOST_SKIPPED = 1
DECAY = 0.6
#: The places of a subsequence's characters after its first.
GAPS = [
    (*inner, last)
    for last in range(CHARACTERS - 1, CHARACTERS + MOST_SKIPPED)
    for inner in combinations(range(1, last), CHARACTERS - 2)
]
HASH_BITS = 20
BUCKETS = 1 << HASH_BITS
FACTORS = np.random.default_rng(5).integers(0, 1 << 31, CHARACTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)

#: A longer sentence counts as several, cut between words.
SENTENCE_CHARACTERS = 100
#: Texts are worked on together up to this many characters; a longer text comes in overlapping parts.
BATCH_CHARACTERS = 1_000_000

#: A subsequence takes part if toxic texts hold it this much more often, as a logarithm.
LEAST_CONTRAST = 1.0
RARE = 0.003
LANDMARKS = 200
WITNESSES = 4
ROUNDS = 2
#: Most labelled texts the machine learns from.
MAX_TRAINING_ROWS = 3000
THRESHOLD = 0.3
STEEPNESS = 4.0

DROPPED, LETTER, BLANK, STOP, LINE_END = range(5)
KNOWN_CHARACTERS = 0x30000


class Sentences(NamedTuple):
    """Sentences laid end to end: their characters, where each starts, and the text it is from."""

    codes: np.ndarray
    starts: np.ndarray
    owner: np.ndarray

    def strings(self, chosen: np.ndarray) -> list[str]:
        ends = np.append(self.starts, len(self.codes))[1:]
        return [self.codes[self.starts[i] : ends[i]].tobytes().decode("utf-32-le", "surrogatepass") for i in chosen]


@cache
def character_kinds() -> np.ndarray:
    """What each character is to a sentence; characters past the table count as letters."""
    kinds = np.full(KNOWN_CHARACTERS + 1, LETTER, np.uint8)
    for code in range(KNOWN_CHARACTERS):
        char = chr(code)
        kinds[code] = LETTER if char.isalpha() else BLANK if char.isspace() else STOP if char in ".!?。！？" else DROPPED
    kinds[[10, 13]] = LINE_END
    return kinds


def sentences(texts: list[str]) -> Sentences:
    """The sentences of texts, in lower case and without digits and signs.

    A sentence ends with its line, or at a full stop, exclamation or question mark
    before a blank. Letters written apart (``s t u p``) are joined to a word.
    """
    lines = [t.lower() + "\n" for t in texts]
    codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = character_kinds()[np.minimum(codes, KNOWN_CHARACTERS)]
    blank = (kind == BLANK) | (kind == LINE_END)
    ends = kind == LINE_END
    ends[1:] |= (kind[:-1] == STOP) & blank[1:]
    number = np.cumsum(ends) - ends
    owner = np.repeat(np.arange(len(texts)), np.fromiter(map(len, lines), np.int64, len(lines)))

    kept = np.flatnonzero((kind == LETTER) | blank)
    kept = kept[~blank[kept] | ~np.append(True, blank[kept[:-1]])[: len(kept)]]  # one blank of each run
    gap = blank[kept]
    alone = ~gap & np.append(True, gap[:-1])[: len(gap)] & np.append(gap[1:], True)[: len(gap)]
    between = np.zeros(len(gap), bool)
    between[1:-1] = gap[1:-1] & alone[:-2] & alone[2:] & (number[kept[1:-1]] == number[kept[2:]])
    kept, gap = kept[~between], gap[~between]

    at, number = np.arange(len(kept)), number[kept]
    first = np.append(True, number[1:] != number[:-1])[: len(kept)]
    sentence = np.maximum.accumulate(np.where(first, at, 0))
    before_word = gap & ~np.append(first[1:], True)[: len(kept)]
    word = np.maximum.accumulate(np.where(first | before_word, at, 0))
    part = (word - sentence) // SENTENCE_CHARACTERS
    starts = np.flatnonzero(first | np.append(False, part[1:] != part[:-1])[: len(kept)])
    return Sentences(np.where(gap, np.uint32(32), codes[kept]), starts, owner[kept[starts]])


def subsequences(found: Sentences) -> Iterator[tuple[np.ndarray, np.ndarray, np.float32]]:
    """The hash bucket of the subsequence that starts at each character, one gap pattern after another.

    With it come whether the subsequence ends within its sentence, and its weight.
    """
    size = len(found.codes)
    ends = np.append(found.starts, size)[1:]
    left = np.repeat(ends, ends - found.starts) - np.arange(size)
    padded = np.append(found.codes, np.zeros(GAPS[-1][-1], np.uint32))
    mixed = [padded * factor for factor in FACTORS]
    for gap in GAPS:
        total = mixed[0][:size].copy()
        for place, step in enumerate(gap, 1):
            total += mixed[place][step : step + size]
        yield total >> np.uint32(32 - HASH_BITS), left > gap[-1], np.float32(DECAY ** (gap[-1] - CHARACTERS + 1))


def weigh(found: Sentences, weights: np.ndarray) -> np.ndarray:
    """The sum of its subsequences' weights for each sentence."""
    total = np.zeros(len(found.codes), np.float32)
    for bucket, inside, weight in subsequences(found):
        total += np.where(inside, weights[bucket] * weight, np.float32(0))
    return np.add.reduceat(total, found.starts) if len(found.starts) else total


def batches_of_sentences(texts: pd.Series) -> Iterator[tuple[np.ndarray, Sentences]]:
    """Sentences of many whole texts in batches of bounded size, with the text numbers of each batch."""
    step = BATCH_CHARACTERS - 2 * SENTENCE_CHARACTERS
    numbers, parts, size = [], [], 0
    for number, text in enumerate(texts):
        for start in range(0, max(len(text), 1), step):
            part = text[start : start + BATCH_CHARACTERS]
            if size + len(part) > BATCH_CHARACTERS and parts:
                yield np.array(numbers), sentences(parts)
                numbers, parts, size = [], [], 0
            numbers.append(number)
            parts.append(part)
            size += len(part)
    if parts:
        yield np.array(numbers), sentences(parts)


class ToxicityModel:
    """A weight for each subsequence, and the machine's bias."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights.astype(np.float32), bias

    def margins(self, texts: pd.Series) -> np.ndarray:
        """The margin of each text's strongest sentence."""
        best = np.full(len(texts), -np.inf)
        for numbers, found in batches_of_sentences(texts):
            np.maximum.at(best, numbers[found.owner], weigh(found, self.weights))
        return best + self.bias

    def chances(self, texts: pd.Series) -> np.ndarray:
        """Chances from 0 to 1; the machine's boundary comes to lie at the threshold."""
        boundary = np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(STEEPNESS * self.margins(texts) + boundary, -30, 30)))


def strongest(margins: np.ndarray, owner: np.ndarray, most: int) -> np.ndarray:
    """The places of each owner's strongest sentences, at most ``most``, the first of equal ones first."""
    order = np.lexsort((-margins, owner))
    return order[pd.Series(owner[order]).groupby(owner[order]).cumcount().to_numpy() < most]


def train_machine(witnesses: list[list[str]], labels: list[int], contrast: np.ndarray, seed: int = 11) -> ToxicityModel:
    """The machine from the strongest sentences of each text, its label, and the subsequences' contrast."""
    toxic = np.asarray(labels, int) > 0
    if not contrast.any() or toxic.all() or not toxic.any():
        return ToxicityModel(np.zeros(BUCKETS), 1.0 if len(toxic) and toxic.all() else -1.0)
    owner = np.repeat(np.arange(len(witnesses)), [len(w) for w in witnesses])
    lines = np.array([s for w in witnesses for s in w], object)
    clean = np.flatnonzero(~toxic[owner])
    margins = weigh(sentences(lines.tolist()), contrast)
    dice = np.random.default_rng(seed)
    for _ in range(ROUNDS):
        best = strongest(margins, owner, 1)
        positive = best[toxic[owner[best]]]
        model = _fit(lines[positive].tolist(), lines[clean].tolist(), contrast, dice)
        margins = weigh(sentences(lines.tolist()), model.weights)
    return model


def _fit(positive: list[str], negative: list[str], contrast: np.ndarray, dice: np.random.Generator) -> ToxicityModel:
    """A linear machine on Nyström features, its weights then carried back to the subsequences."""
    landmarks = [
        *dice.choice(positive, min(len(positive), LANDMARKS * 3 // 4), replace=False),
        *dice.choice(negative, min(len(negative), LANDMARKS // 4), replace=False),
    ]
    found = sentences(landmarks)
    parts = list(subsequences(found))
    used = np.unique(np.concatenate([bucket[inside] for bucket, inside, _ in parts]))
    used = used[contrast[used] > 0]
    place = np.zeros(BUCKETS, np.int64)  # row 0 is for subsequences that no landmark has
    place[used] = np.arange(1, len(used) + 1)
    space = np.zeros((len(used) + 1, len(landmarks)), np.float32)
    number = np.repeat(np.arange(len(landmarks)), np.diff(np.append(found.starts, len(found.codes))))
    for bucket, inside, weight in parts:
        np.add.at(space, (place[bucket] * inside, number), weight)
    space[0] = 0
    space[1:] *= contrast[used, None] / 10
    values, axes = np.linalg.eigh((space.T @ space).astype(float))
    keep = values > 1e-4 * max(values.max(), 1e-9)
    whiten = axes[:, keep] / np.sqrt(values[keep])
    space[1:] *= contrast[used, None] / 10

    features = np.vstack([_kernel(lines[i : i + 400], place, space) for lines in (positive, negative) for i in range(0, len(lines), 400)])
    x = np.hstack([features @ whiten, np.ones((len(features), 1))])
    y = np.r_[np.ones(len(positive)), -np.ones(len(negative))]
    # Halfway between equal texts and equal classes, as toxic texts are rare.
    shares = np.sqrt([len(positive), len(negative) / WITNESSES])
    cost = np.repeat(shares / shares.sum() / [len(positive), len(negative)], [len(positive), len(negative)])
    ridge = np.diag(np.r_[np.full(x.shape[1] - 1, 1e-3), 1e-9])
    w = np.zeros(x.shape[1])
    for _ in range(30):  # Newton steps on the squared hinge
        wrong = y * (x @ w) < 1
        costly = x[wrong].T * cost[wrong]
        step = np.linalg.solve(ridge + costly @ x[wrong], costly @ y[wrong])
        settled = np.allclose(step, w, atol=1e-6)
        w = step
        if settled:
            break
    weights = np.zeros(BUCKETS)
    weights[used] = space[1:] @ (whiten @ w[:-1])
    return ToxicityModel(weights, float(w[-1]))


def _kernel(lines: list[str], place: np.ndarray, space: np.ndarray) -> np.ndarray:
    """The kernel's values between sentences and landmarks."""
    found = sentences(lines)
    total = sum(space[place[bucket] * inside] * weight for bucket, inside, weight in subsequences(found))
    return np.add.reduceat(total, found.starts)


def subsequence_contrast(sample: DataFrame) -> np.ndarray:
    """How much more often toxic texts hold each subsequence, as a logarithm; zero below the least contrast.

    ``sample`` holds (text, label). Texts are counted in the tasks; only subsequences
    with enough contrast reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
                here = np.zeros(BUCKETS, bool)
                for _, found in batches_of_sentences([text]):
                    for bucket, inside, _ in subsequences(found):
                        here[bucket[inside]] = True
                held[int(label > 0)] += here
        some = np.flatnonzero(held.any(axis=0))
        yield pa.record_batch([some, held[1, some], held[0, some]], ["bucket", "toxic", "clean"])

    texts = sample.agg(F.count_if(F.col("label") > 0).alias("toxic"), F.count_if(F.col("label") <= 0).alias("clean")).first()
    share = [F.sum(kind) / F.lit(max(texts[kind], 1)) + F.lit(RARE) for kind in ("toxic", "clean")]
    found = (
        sample.mapInArrow(count, "bucket long, toxic long, clean long")
        .groupBy("bucket")
        .agg(F.log(share[0] / share[1]).alias("contrast"))
        .where(F.col("contrast") > LEAST_CONTRAST)
        .toArrow()
    )
    contrast = np.zeros(BUCKETS, np.float32)
    contrast[found["bucket"].to_numpy()] = found["contrast"].to_numpy()
    return contrast


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """The machine for ``labels.toxic``, learnt from at most ``max_rows`` labelled texts.

    Whole texts stay in the tasks. The driver gets a few sentences of each.
    """
    spark = docs.sparkSession
    tasks = spark.sparkContext.defaultParallelism
    sample = cut(labelled_sample(docs, labels, "toxic", max_rows).repartition(tasks))
    shared = spark.sparkContext.broadcast(subsequence_contrast(sample))

    @F.pandas_udf("array<string>")
    def witnesses(texts: pd.Series) -> pd.Series:
        chosen = [[] for _ in texts]
        for numbers, found in batches_of_sentences(texts):
            margins, owner = weigh(found, shared.value), numbers[found.owner]
            places = strongest(margins, owner, WITNESSES)
            for number, line, margin in zip(owner[places], found.strings(places), margins[places]):
                chosen[number].append((-margin, line))
        return pd.Series([[line for _, line in sorted(lines)[:WITNESSES]] for lines in chosen], dtype=object)

    rows = sample.select(witnesses("text").alias("lines"), "label").collect()
    found = sorted((int(r.label > 0), r.lines) for r in rows)
    return train_machine([lines for _, lines in found], [label for label, _ in found], shared.value)


def toxicity_score(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """The chance, from 0 to 1, that a whole text holds a toxic sentence.

    A null text counts as empty; an empty text scores as a clean one.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.chances(texts), dtype="float64")

    return score(whole_text(text))


def toxicity_report(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, with the fold that training never saw marked."""
    docs = read_table(spark, tables, "documents")
    model = train_toxicity(docs, read_table(spark, tables, "labels"))
    return docs.select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), toxicity_score(spark, model, F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below the threshold, all columns as they were.

    Null and empty texts are clean, so their documents stay. Without labels of both
    kinds nothing is learnt: all documents stay, or go if every label says toxic.
    """
    spark = docs.sparkSession
    return docs.where(toxicity_score(spark, train_toxicity(docs, labels), docs["text"]) < threshold)
