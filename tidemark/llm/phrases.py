"""Mining collocations: phrases of two to four words whose parts keep together.

Words that are frequent enough get ids in order of frequency, and texts become rows
of ids. Neighbouring ids make pairs, counted tile by tile: frequent ids meet in the
first tiles, which are dense and counted by direct addressing; the rest goes into
sorted lists of coordinates. Frequent pairs are ranked anew and take the place of
the ids, so that their neighbours make phrases of one word more, and so on.

Which pairs are frequent is known to every task from a filter of bounded size. It may
let a rare pair pass, never the reverse, and all counts stay exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.corpus import cut, key_filter, may_hold, read_table

LEAST = 30
LONGEST = 4
TOP = 2000
#: A candidate goes if a longer one occurs at least this often, in percent of its own count.
SWALLOWED = 80
SCALE = 2_000_000

#: Tokens that share one list of words, which bounds a task's memory.
BLOCK = 5_000_000
#: Places in a block whose phrases are counted at once.
SLICE = 2_000_000
#: Ids along a tile's edge, and the tiles along the edge of the corner that may be dense.
EDGE = 512
CORNER = 8

BREAK = b"."
#: Lower case for A-Z, one sign for all that ends a piece, and blanks for tabs.
SIGNS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\v\f\r\t", b"abcdefghijklmnopqrstuvwxyz" + BREAK * 10 + b" ")


class Numbering(dict):
    """Numbers for words in order of appearance; 0 stands for the end of a piece."""

    def __init__(self, numbers: Iterator[int]):
        super().__init__({BREAK: 0})
        self.numbers = numbers

    def __missing__(self, word: bytes) -> int:
        self[word] = number = next(self.numbers)
        return number


def pack(numbers: np.ndarray) -> tuple[int, bytes]:
    return len(numbers), pa.compress(numbers.astype(np.int32).tobytes(), codec="zstd", asbytes=True)


def unpack(size: int, packed: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, 4 * size, codec="zstd"), np.int32)


def count_pairs(left: np.ndarray, right: np.ndarray, ids: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs, as ``left * ids + right``, and how often each occurs."""
    corner = (left < CORNER * EDGE) & (right < CORNER * EDGE)
    a, b = left[corner], right[corner]
    tile = (a // EDGE * CORNER + b // EDGE).astype(np.uint8)
    full = np.bincount(tile, minlength=CORNER * CORNER)
    order, ends = np.argsort(tile, kind="stable"), np.cumsum(full)
    sparse, keys, times = [left[~corner] * ids + right[~corner]], [], []
    for number, (size, end) in enumerate(zip(full, ends)):
        own = order[end - size : end]
        if size < EDGE * EDGE // 8:
            sparse.append(a[own] * ids + b[own])
            continue
        top, side = number // CORNER * EDGE, number % CORNER * EDGE
        cells = np.bincount((a[own] - top) * EDGE + b[own] - side)
        found = np.flatnonzero(cells)
        keys.append((found // EDGE + top) * ids + found % EDGE + side)
        times.append(cells[found])
    found, n = np.unique(np.concatenate(sparse), return_counts=True)
    return np.concatenate([*keys, found]), np.concatenate([*times, n])


def phrase_key(words: list[np.ndarray], ids: int) -> tuple[np.ndarray, np.ndarray]:
    """Phrases of two to four word ids as two numbers each."""
    halves = [words[0] * ids + words[1], np.zeros(len(words[0]), np.int64)]
    for word in words[2:]:
        halves[1] = halves[1] * ids + word
    return halves[0], halves[1]


def key_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ right.astype(np.uint64)) * np.uint64(0xC2B2AE3D27D4EB4F)
    return mixed ^ mixed >> np.uint64(32)


def count_phrases(row: np.ndarray, length: int, ids: int, filters: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A row's distinct phrases of ``length`` words, as keys, and how often each occurs.

    Phrases count only if all shorter ones within them pass their filter.
    """
    ranks, size = row, ids
    for shorter, frequent in enumerate(filters[: length - 2], 2):
        both = np.flatnonzero((ranks[:-1] > 0) & (ranks[1:] > 0))
        both = both[may_hold(frequent, key_hashes(*phrase_key([row[both + i].astype(np.int64) for i in range(shorter)], ids)))]
        _, number, times = np.unique(ranks[both].astype(np.int64) * size + ranks[both + 1], return_inverse=True, return_counts=True)
        rank = np.empty(len(times), np.int64)
        rank[np.argsort(-times, kind="stable")] = np.arange(1, len(times) + 1)
        ranks, size = np.zeros(len(row), np.int64), len(times) + 1
        ranks[both] = rank[number]
    both = np.flatnonzero((ranks[:-1] > 0) & (ranks[1:] > 0))
    keys, times = count_pairs(ranks[both].astype(np.int64), ranks[both + 1].astype(np.int64), size)
    words = [keys // size, keys % size]
    if length > 2:
        where = np.zeros(size, np.int64)
        where[ranks] = np.arange(len(ranks))  # any place where the shorter phrase begins
        left, right = where[words[0]], where[words[1]]
        words = [row[left + i].astype(np.int64) for i in range(length - 1)] + [row[right + length - 2].astype(np.int64)]
    return *phrase_key(words, ids), times


BLOCKS = "block long, size long, row binary, lang string, words binary, places binary, times binary"


def _number_words(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """Blocks of texts as rows of numbers, and per block and language what the numbers stand for."""
    names = [field.split()[0] for field in BLOCKS.split(", ")]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.string(), pa.binary(), pa.binary(), pa.binary()]
    blocks = count(TaskContext.get().partitionId() << 32)
    rows, known, numbers, size = [], {}, count(1), 0

    def finished() -> pa.RecordBatch:
        row, block = np.concatenate(rows), next(blocks)
        times = np.bincount(row)
        found = [(block, *pack(row), None, None, None, None)]
        for lang, words in known.items():
            del words[BREAK]
            places = np.fromiter(words.values(), np.int32, len(words))
            found.append((block, None, None, lang, b" ".join(words), places.tobytes(), times[places].astype(np.int32).tobytes()))
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if lang not in known:
                known[lang] = Numbering(numbers)
            words = text.translate(SIGNS).replace(BREAK, b" . ").split()
            rows.append(np.fromiter(map(known[lang].__getitem__, words), np.int32, len(words)))
            rows.append(np.zeros(1, np.int32))
            size += len(words) + 1
            if size >= limit:
                yield finished()
                rows, known, numbers, size = [], {}, count(1), 0
    if rows:
        yield finished()


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's distinct words; a row without a word counts all words of the language."""
    for batch in batches:
        for block, lang, words, places, times in zip(*(c.to_pylist() for c in batch.columns)):
            words, places, times = [*words.split(b" "), None], np.frombuffer(places, np.int32).astype(np.int64), np.frombuffer(times, np.int32).astype(np.int64)
            if len(places):
                columns = [np.full(len(words), block), [lang] * len(words), pa.array(words, pa.binary()).cast(pa.string())]
                yield pa.record_batch([*map(pa.array, columns), pa.array(np.r_[places, 0]), pa.array(np.r_[times, times.sum()])], ["block", "lang", "word", "key", "n"])


def _renumber(left: pa.Table, right: pa.Table) -> pa.Table:
    """A block's row with the words' ids in place of its own numbers, and 0 for rare words."""
    found, ids = (right.column(c).to_numpy() for c in ("key", "id"))
    rows = []
    for block, size, row in zip(*(left.column(c).to_pylist() for c in ("block", "size", "row"))):
        row = unpack(size, row)
        new = np.zeros(int(row.max(initial=0)) + 1, np.int32)
        new[found] = ids
        row = new[row]
        rows.append((block, *pack(row[(row > 0) | np.r_[False, row[:-1] > 0]])))  # one 0 is enough to part the others
    return pa.table([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 3, (pa.int64(), pa.int64(), pa.binary()))], ["block", "size", "row"])


def _counter(length: int, ids: int, filters: list[np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, row in zip(*(c.to_pylist() for c in batch.columns)):
                row = unpack(size, row)
                for first in range(0, size, SLICE):  # slices overlap by the words that a phrase needs after its first
                    found = count_phrases(row[first : first + SLICE + length - 1], length, ids, filters)
                    for start in range(0, len(found[0]), 1 << 17):
                        yield pa.record_batch([pa.array(c[start : start + (1 << 17)]) for c in found], ["left", "right", "n"])

    return count_blocks


def frequent_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST) -> DataFrame:
    """All phrases that occur at least ``least`` times: (lang, words, a), words being an array.

    Phrases have up to ``longest`` words, four at most, and stay within a piece, a stretch of text
    without ``.,;:!?`` and line ends. Counts are exact and cover all texts, repeated
    rows included. Only A to Z are lower-cased. A null text counts as empty, a null
    language as ``und``. A row without words counts all words of its language. An
    empty table gives no rows. Columns other than ``text`` and ``lang`` play no part.
    """
    texts = docs.select(F.coalesce(docs["lang"], F.lit("und")).alias("lang"), docs["text"].cast("binary").alias("text")).where("text IS NOT NULL")
    limit = BLOCK
    blocks = cut(texts.mapInArrow(lambda batches: _number_words(batches, limit), BLOCKS))
    words = blocks.where("lang IS NOT NULL").select("block", "lang", "words", "places", "times")
    words = words.mapInArrow(_words, "block long, lang string, word string, key long, n long")
    rows = blocks.where("row IS NOT NULL").select("block", "size", "row")
    # Ids follow frequency closely: each bucket of words ranks its own, and the buckets take turns.
    buckets = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    same, own = Window.partitionBy("bucket", "lang", "word"), Window.partitionBy("bucket").orderBy(F.desc("a"), "lang", "word")
    found = words.withColumn("bucket", F.pmod(F.xxhash64("lang", "word"), F.lit(buckets))).repartition("bucket")
    found = found.withColumns({"a": F.sum("n").over(same), "first": F.min("block").over(same) == F.col("block")})
    found = found.where((F.col("a") >= least) | F.col("word").isNull()).withColumn("id", (F.dense_rank().over(own) - 1) * buckets + F.col("bucket") + 1)
    found = cut(found.select("block", "key", F.when(F.col("word").isNotNull(), F.col("id")).alias("id"), F.when(F.col("first"), F.struct("lang", "word", "a")).alias("name")))
    totals = found.where("name IS NOT NULL AND id IS NULL").select("name.lang", F.array().cast("array<string>").alias("words"), "name.a")
    names = found.where("name IS NOT NULL AND id IS NOT NULL").select("id", "name.*")
    ids = (names.agg(F.max("id")).head()[0] or 0) + 1
    if ids >= 1 << 31:
        raise OverflowError(f"{ids} frequent words are too many to number their pairs in 64 bits; raise the least count")
    answers = found.where("id IS NOT NULL").select("block", "key", "id")
    rows = cut(rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_renumber, "block long, size long, row binary"))

    every, filters = [totals, names.select("lang", F.array("word").alias("words"), "a")], []
    for length in range(2, longest + 1):
        found = rows.select("size", "row").mapInArrow(_counter(length, ids, filters), "left long, right long, n long")
        found = cut(found.groupBy("left", "right").agg(F.sum("n").alias("a")).where(F.col("a") >= least))
        if length < longest:
            filters.append(key_filter(found.select("left", "right"), key_hashes))
        places = [F.expr(f"left DIV {ids}"), F.expr(f"left % {ids}"), *[[], [F.col("right")], [F.expr(f"right DIV {ids}"), F.expr(f"right % {ids}")]][length - 2]]
        found = found.select("a", *[p.alias(f"id{i}") for i, p in enumerate(places)])
        for i in range(length):
            word = names.select(F.col("id").alias(f"id{i}"), F.col("word").alias(f"word{i}"), *["lang"] * (i == 0))
            found = found.join(word, f"id{i}")
        every.append(found.select("lang", F.array(*[f"word{i}" for i in range(length)]).alias("words"), "a"))
    return reduce(DataFrame.union, every)


def mine_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """Each language's best phrases: (lang, rank, phrase, a, l, r, n, score).

    A phrase that occurs ``a`` times is cut after every word but the last; ``l`` and
    ``r`` are the counts of the two parts, and the score is ``2000000 * a / (l + r)``,
    rounded down. The lowest-scoring cut counts, of equal ones the first. A phrase goes
    if a longer one around it occurs at least 80 % as often. ``n`` counts all words of
    the language. Ties rank by higher ``a``, then by phrase. See ``frequent_phrases``
    for what counts as a word and for nulls, empty texts and empty tables.
    """
    counts = cut(frequent_phrases(docs, least, longest).withColumn("phrase", F.array_join("words", " ")))
    found = counts.where(F.size("words") > 1)

    part = lambda name: counts.where(F.size("words") > 0).select("lang", F.col("phrase").alias(name + "_part"), F.col("a").alias(name))
    k, size = F.col("k"), F.size("words")
    cuts = found.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice("words", 1, k), " ").alias("l_part"),
        F.array_join(F.slice("words", k + 1, size - k), " ").alias("r_part"),
    )
    cuts = cuts.join(part("l"), ["lang", "l_part"]).join(part("r"), ["lang", "r_part"])
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    cuts = cuts.withColumns({"scaled": wide("a") * SCALE, "both": wide("l") + wide("r")}).withColumn("score", F.expr("scaled DIV both"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: F.array_join(F.slice("words", i, n), " "))))
    longer = found.where(size > 2).select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    scored = scored.join(longer, ["lang", "phrase"], "left").where(F.col("around").isNull() | (wide("around") * 100 < wide("a") * SWALLOWED))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where(F.size("words") == 0).select("lang", F.col("a").alias("n"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def phrases_report(spark: SparkSession, tables: str) -> DataFrame:
    """The best collocations of every language in the documents."""
    return mine_phrases(read_table(spark, tables, "documents"))
