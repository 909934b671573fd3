"""Removing lines that repeat, exactly or within a few edits.

Lines at most two edits apart are found by a segment-partition join. A line is cut
into three segments, so two edits leave at least one of them intact. The segments
are indexed by line length and place. Each line probes the indexes of its own and
of slightly shorter lengths with those of its substrings that could be the intact
segment. What meets is verified with a banded bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import cut, read_table, whole_text

EDITS = 2
#: Shorter lines go only when they repeat exactly: their segments would meet too many others by chance.
MIN_CHARS = 20
#: Up to this many candidate lines, their hashes are broadcast to pick out the texts.
MAX_BROADCAST_LINES = 2_000_000

BASE = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xC2B2AE3D27D4EB4F)
#: The odd base's inverse modulo 2**64.
UNBASE = np.uint64(pow(int(BASE), -1, 1 << 64))


def edits_within(a: str, b: str, limit: int) -> bool:
    """Whether two strings are at most ``limit`` edits apart.

    One bit row for each number of edits marks the places in ``a`` that the part of
    ``b`` read so far can have reached; only places near the diagonal are kept.
    """
    if abs(len(a) - len(b)) > limit:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    a, b = a[start:][::-1], b[start:][::-1]
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    a, b = a[start:], b[start:]
    at: dict[str, int] = {}
    for i, char in enumerate(a):
        at[char] = at.get(char, 0) | 2 << i
    rows = [(2 << d) - 1 for d in range(limit + 1)]
    for j, char in enumerate(b, 1):
        band = (1 << (j + limit + 1)) - (1 << max(0, j - limit))
        match, new = at.get(char, 0), []
        for d, row in enumerate(rows):
            reached = row << 1 & match
            if d:
                reached |= rows[d - 1] | rows[d - 1] << 1 | new[d - 1] << 1
            new.append(reached & band)
        rows = new
        if not rows[-1]:
            return False
    return bool(rows[-1] >> len(a) & 1)


def segment_keys(lines: list[str], probe: bool, edits: int = EDITS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index or probe keys of many lines at once: the line's number, the key, and its signature.

    The signature has a bit for each class of characters, in its lower half, and of
    pairs of neighbours, in its upper half, that occurs an odd number of times. One
    edit changes at most two bits of the lower and four of the upper half.
    """
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    first = np.cumsum(sizes) - sizes
    following = np.r_[codes[1:], np.uint64(0)]
    following[first + sizes - 1] = 0
    marks = [(codes * BASE ^ other) * MIX >> np.uint64(59) for other in (np.uint64(0), following)]
    signature = np.bitwise_xor.reduceat(np.uint64(1) << marks[0] ^ np.uint64(1 << 32) << marks[1], first)
    longest = int(sizes.max())
    powers = np.cumprod(np.r_[np.uint64(1), np.full(longest, BASE)], dtype=np.uint64)
    unpowers = np.cumprod(np.r_[np.uint64(1), np.full(longest, UNBASE)], dtype=np.uint64)
    place = np.arange(len(codes)) - np.repeat(first, sizes)
    sums = np.r_[np.uint64(0), np.cumsum((codes + np.uint64(1)) * powers[place], dtype=np.uint64)]

    parts = edits + 1
    numbers, keys = [], []
    for shorter in range(parts) if probe else (0,):
        partner = sizes - shorter
        width, longer = partner // parts, parts - partner % parts
        for i in range(parts):
            start, size = i * width + np.maximum(0, i - longer), width + (i >= longer)
            shifts = range(max(-i, shorter - edits + i), min(i, shorter + edits - i) + 1) if probe else (0,)
            for shift in shifts:
                a = start + shift
                ok = np.flatnonzero((a >= 0) & (a + size <= sizes))
                left = first[ok] + a[ok]
                value = (sums[left + size[ok]] - sums[left]) * unpowers[a[ok]]
                value = (value ^ (partner[ok] * parts + i).astype(np.uint64) * BASE) * MIX
                numbers.append(ok)
                keys.append(value ^ value >> np.uint64(29))
    number = np.concatenate(numbers)
    return number, np.concatenate(keys).view(np.int64), signature.view(np.int64)[number]


def _lines(docs: DataFrame) -> DataFrame:
    """The lines that are not blank: (doc_id, pos, line, h, g), h and g naming the line."""
    rows = docs.where(docs["doc_id"].isNotNull()).select(docs["doc_id"], F.posexplode(F.split(whole_text(docs["text"]), "\n")).alias("pos", "line"))
    return rows.where(F.col("line").rlike(r"\S")).withColumns(
        {"h": F.xxhash64("line"), "g": F.xxhash64(F.lit("line"), "line")}
    )


def lines_that_meet(lines: DataFrame, edits: int = EDITS) -> DataFrame:
    """Different lines that share a segment and could be close: the hashes (a, b), a pair once or more.

    A line that many batches hold is indexed once, so the rows grow with its copies, not with their square.
    """

    def keys(probe: bool):
        def make(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                batch = batch.drop_duplicates("h")
                if len(batch):
                    number, key, signature = segment_keys(batch["line"].tolist(), probe, edits)
                    yield pd.DataFrame({"key": key, "line": batch["h"].to_numpy()[number], "signature": signature})

        return make

    rows = lines.select("h", "line")
    schema = "key long, line long, signature long"
    index = rows.mapInPandas(keys(False), schema).distinct().alias("i")
    probe = rows.mapInPandas(keys(True), schema).alias("p")
    apart = F.col("i.signature").bitwiseXOR(F.col("p.signature"))
    alike = (F.bit_count(apart.bitwiseAND(F.lit(0xFFFFFFFF))) <= 2 * edits) & (F.bit_count(F.shiftrightunsigned(apart, 32)) <= 4 * edits)
    meet = (F.col("i.key") == F.col("p.key")) & (F.col("i.line") != F.col("p.line")) & alike
    return index.join(probe, meet).select(F.least("i.line", "p.line").alias("a"), F.greatest("i.line", "p.line").alias("b"))


def near_lines(lines: DataFrame, edits: int = EDITS) -> DataFrame:
    """Different lines at most ``edits`` apart: (h, g) of one, (h2, g2) of the other."""
    pairs = cut(lines_that_meet(lines, edits).distinct())
    wanted = cut(pairs.select(F.explode(F.array("a", "b")).alias("h")).distinct())
    wanted = F.broadcast(wanted) if wanted.count() <= MAX_BROADCAST_LINES else wanted
    texts = lines.join(wanted, "h", "left_semi").select("h", "g", "line").distinct()

    def close(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ok = [edits_within(a, b, edits) for a, b in zip(batch.pop("line"), batch.pop("line2"))]
            yield batch[np.array(ok, bool)]

    names = ["h", "g", "line"]
    left, right = (texts.toDF(*[n + end for n in names]) for end in ("", "2"))
    both = pairs.join(left, pairs["a"] == left["h"]).join(right, pairs["b"] == right["h2"]).drop("a", "b")
    return both.mapInPandas(close, "h long, g long, h2 long, g2 long")


def repeated_lines(docs: DataFrame, edits: int = EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Per document with any, the lines that repeat an earlier one: (doc_id, repeats, near).

    ``repeats`` holds the numbers, from 0, of all such lines, ``near`` of those that
    only come close to an earlier line. Earlier means of a smaller doc_id, or further
    up in the same document. Rows that share a doc_id count as one document. Lines of
    fewer than ``min_chars`` characters count only as exact repeats. Rows without a
    doc_id are left out, and so are blank lines, which only set paragraphs apart.
    """
    lines = _lines(docs)
    places = cut(lines.select("doc_id", "pos", "h", "g"))
    place = F.struct("doc_id", "pos")
    firsts = places.groupBy("h", "g").agg(F.min(place).alias("first"), (F.min(place) != F.max(place)).alias("again"))
    near = cut(near_lines(lines.where(F.length("line") >= min_chars), edits))
    near = near.union(near.select("h2", "g2", "h", "g"))
    other = firsts.select(F.col("h").alias("h2"), F.col("g").alias("g2"), F.col("first").alias("other"))
    late = near.join(other, ["h2", "g2"]).groupBy("h", "g").agg(F.min("other").alias("other"))
    marked = (
        firsts.join(late, ["h", "g"], "left")
        .select("h", "g", "first", F.coalesce(F.col("other") < F.col("first"), F.lit(False)).alias("near"), "again")
        .where("near OR again")
    )
    found = places.join(marked, ["h", "g"]).where(F.col("near") | (place != F.col("first")))
    return found.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("pos")).alias("repeats"),
        F.sort_array(F.collect_set(F.when(place == F.col("first"), F.col("pos")))).alias("near"),
    )


def drop_repeated_lines(docs: DataFrame, edits: int = EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """The documents without the lines that repeat earlier ones; all other columns as they were.

    A document of which nothing is left keeps an empty text, and a null text stays null.
    """
    found = repeated_lines(docs, edits, min_chars).select(F.col("doc_id").alias("id"), "repeats")
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    rows = docs.select(row).join(found, F.col("row.doc_id") == F.col("id"), "left")
    return rows.select(F.col("row").withField("text", _without(F.col("row.text"), F.col("repeats"))).alias("row")).select("row.*")


def _without(text: Column, repeats: Column) -> Column:
    kept = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(repeats, i))
    return F.when(repeats.isNull(), text).otherwise(F.array_join(kept, "\n"))


def repeated_lines_report(spark: SparkSession, tables: str) -> DataFrame:
    """For every document the number of its lines, and which of them repeat earlier lines."""
    docs = read_table(spark, tables, "documents")
    found = repeated_lines(docs)
    none = F.array().cast("array<int>")
    return (
        docs.select("doc_id", F.size(F.split(whole_text(), "\n")).alias("n_lines"))
        .join(found, "doc_id", "left")
        .select("doc_id", "n_lines", F.coalesce("repeats", none).alias("repeats"), F.coalesce("near", none).alias("near"))
    )
