"""Near-duplicate documents by SimHash fingerprints and Golay-code fuzzy hashing.

A fingerprint has 64 bits, each the majority over the hashes of a text's word
shingles. Fingerprints that differ in at most two bits are linked.

To find them, a fingerprint is cut into three segments. Two errors leave at least
one segment intact. The segment after it differs in at most two bits, so its
decodings share a codeword of the binary Golay code: every word of 23 bits lies
within three bits of exactly one codeword, and words two bits apart have a word
between them. A key joins the intact segment with the index of one codeword near
the next; a segment has one or six of these.

Fingerprints that share a key are candidates. They are verified through the words
one bit away from them: two fingerprints share such a word only if they differ in
at most two bits. Only bits that vary among the candidates of a key are tried. Each word links its fingerprints to the smallest one, so a group
of many variants yields as many links as members, not all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.corpus import cut, read_table, whole_text

SHINGLE = 3
SEED = 42
BITS = 64
#: First bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: The Golay code's generator polynomial; it divides every codeword.
GENERATOR = 0b101011100011


def simhash(text: str) -> int:
    """The fingerprint of a text: ASCII letters in lower case, shingles of three words.

    A text of fewer words has one shingle, a text without words the fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    size = min(SHINGLE, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], SEED) for a, b in zip(starts[: len(words) - size + 1].tolist(), (ends[size - 1 :] - 1).tolist())),
        np.uint64,
    )
    # Bits are counted in pieces so that a very long text needs little memory.
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i : i + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprint(text: Column) -> Column:
    """The fingerprint as a signed long; a null text counts as empty."""

    @F.pandas_udf("long")
    def simhashes(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t) for t in texts], np.uint64).view(np.int64))

    return simhashes(whole_text(text))


def _remainder(words: np.ndarray) -> np.ndarray:
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GENERATOR << (bit - 11), 0)
    return words


def _near_codewords() -> tuple[np.ndarray, np.ndarray]:
    """For each remainder, the flips of at most four bits that lead to codewords, and their number."""
    flips = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)])
    weight = np.array([n for n in range(5) for _ in combinations(range(23), n)])
    table, count = np.zeros((1 << 11, 6), np.int64), np.zeros(1 << 11, np.int64)
    for flip, syndrome, n in zip(flips.tolist(), _remainder(flips).tolist(), weight.tolist()):
        table[syndrome, count[syndrome]] = flip
        count[syndrome] += 1
    return table, count


def fuzzy_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All keys of some fingerprints: the fingerprint's place, and the key."""
    table, count = _near_codewords()
    places, keys = [], []
    parts = [(prints >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64) for first, width in SEGMENTS]
    for i, intact in enumerate(parts):
        fuzzy = parts[(i + 1) % len(parts)]
        syndrome = _remainder(fuzzy)
        for n in range(table.shape[1]):
            has = np.flatnonzero(count[syndrome] > n)
            index = (fuzzy[has] ^ table[syndrome[has], n]) >> 11
            places.append(has)
            keys.append(i << 36 | intact[has] << 12 | index)
    return np.concatenate(places), np.concatenate(keys)


def near_links(prints: DataFrame) -> DataFrame:
    """Links between distinct fingerprints, enough to connect all at most two bits apart.

    ``prints`` has the columns ``print`` and ``doc``, one row a fingerprint. The
    links are pairs of ``doc``: (a, b).
    """

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            place, key = fuzzy_keys(batch["print"].to_numpy(np.int64).view(np.uint64))
            yield pd.DataFrame({"key": key, "print": batch["print"].to_numpy()[place], "doc": batch["doc"].to_numpy()[place]})

    keyed = prints.mapInPandas(keys, "key long, print long, doc long")
    # Fingerprints with a common key differ from each other only in the bits that vary among them.
    shared = (
        keyed.groupBy("key")
        .agg(F.count("*").alias("n"), F.bit_or("print").bitwiseXOR(F.bit_and("print")).alias("varying"))
        .where((F.col("n") > 2) | (F.col("n") == 2) & (F.bit_count("varying") <= 2))
        .select("key", "varying")
    )
    candidates = keyed.join(shared, "key").groupBy("print", "doc").agg(F.bit_or("varying").alias("varying"))
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << b if b < 63 else -(1 << 63)).cast("long") for b in range(BITS)])
    near = candidates.select(
        "doc", "print", F.explode(F.filter(flips, lambda flip: flip.bitwiseAND(F.col("varying")) == flip)).alias("flip")
    ).select("doc", F.col("print").bitwiseXOR(F.col("flip")).alias("word"))
    heads = near.groupBy("word").agg(F.min("doc").alias("b"), F.count("*").alias("n")).where("n > 1").select("word", "b")
    # Spark takes the words to be as few as their fingerprints, and would broadcast them.
    return near.hint("merge").join(heads, "word").where("doc != b").select(F.col("doc").alias("a"), "b").distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint and component: (doc_id, print, component_id).

    The component is named by its smallest doc_id. Equal texts share a fingerprint
    and so a component. Texts without words are linked like any others. Rows with
    a null doc_id keep a null doc_id and join a component like other rows; a group
    of such rows alone has none.
    """
    found = cut(docs.select("doc_id", fingerprint(docs["text"]).alias("print")))
    prints = cut(found.groupBy("print").agg(F.min("doc_id").alias("doc")))
    roots = components(near_links(prints.where("doc IS NOT NULL")))
    named = prints.join(roots, prints["doc"] == roots["node"], "left").select(
        F.col("print").alias("p"), F.coalesce("root", "doc").alias("component_id")
    )
    return found.join(named, found["print"] == named["p"]).select("doc_id", "print", "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each component, the one of smallest doc_id, all columns as they were.

    Of rows that repeat a doc_id, one stays. Rows with a null doc_id stay.
    """
    kept = near_duplicates(docs).where("doc_id = component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    rows = docs.select(row, docs["doc_id"].alias("id"))
    first = rows.join(kept, rows["id"] == kept["kept_id"], "left_semi").dropDuplicates(["id"])
    return first.select("row.*").union(rows.where("id IS NULL").select("row.*"))


def near_duplicate_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal digits, and its component."""
    found = near_duplicates(read_table(spark, tables, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
