"""Document fingerprints: bottom-k sketches of word-shingle hashes.

A sketch keeps the k smallest hashes of a text's distinct five-word shingles.
Sketches of the parts of a text merge into the sketch of the whole. Two sketches
estimate how alike their texts are, how much of one the other contains, and how
many distinct shingles each has. Everything is a Spark SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.corpus import read_table, whole_text

SHINGLE = 5
K = 128
#: Most ranges of ids that the neighbour search deals documents into.
MAX_RANGES = 4096
LOWEST = -(2**63)


def sketch(text: Column, k: int = K, shingle: int = SHINGLE) -> Column:
    """The k smallest shingle hashes of a text, ascending.

    A text of fewer words than a shingle counts as one shingle; a text without
    words, or a null one, has an empty sketch.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return F.transform(F.array(hashed), lambda h: _smallest(_shingles(h, shingle), k))[0]


def _shingles(h: Column, shingle: int) -> Column:
    rolled = F.transform(
        F.sequence(F.lit(0), F.size(h) - shingle), lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(shingle)])
    )
    return F.when(F.size(h) >= shingle, rolled).when(F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(
        F.array().cast("array<bigint>")
    )


def _smallest(hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def merge(a: Column, b: Column, k: int = K) -> Column:
    """The sketch of two texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of common shingles among all of both texts; 1 for two empty texts."""
    both = merge(a, b, k)
    shared = F.size(F.array_intersect(F.array_intersect(both, a), b))
    return F.when(F.size(both) == 0, 1.0).otherwise(shared / F.size(both))


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below k."""
    part = (F.element_at(a, -1).cast("double") - float(LOWEST)) / 2.0**64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / part)


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the first text's shingles that the second has; 1 if the first is empty."""
    common = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, k)))


def as_text(a: Column) -> Column:
    """A sketch as one string of 16 hexadecimal digits a hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def with_next(docs: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Each row with the ``values`` of the row that follows it by ``key``, as the struct ``next``.

    The first row follows the last. Rows are dealt into ranges of keys of about
    equal counts. Each range also gets a copy of the row after it, so every range is
    a window of its own and no task sees all rows. Null keys come first, rows of
    equal keys in the order of their values.
    """
    spark = docs.sparkSession
    place = F.coalesce(F.col(key), F.lit(LOWEST))
    ranges = max(1, min(MAX_RANGES, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    shares = [i / ranges for i in range(1, ranges)]
    found = docs.select(F.percentile_approx(place, shares, 10 * ranges)).head()[0] if shares else None
    limits = F.array(*map(F.lit, sorted(set(found or [])))).cast("array<bigint>")
    # The number of limits not above the key, found by halving.
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(ranges.bit_length()))])
    bucket = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(limits, at + step - 1) <= place, at + step).otherwise(at))
    first = {r[0]: r[1] for r in docs.groupBy(bucket.alias("b")).agg(F.min(place)).collect()}
    used = sorted(first)
    before = {b: used[i - 1] for i, b in enumerate(used)}
    slots = range(max(used, default=0) + 1)
    firsts = F.array(*[F.lit(first.get(b)) for b in slots]).cast("array<bigint>")
    previous = F.array(*[F.lit(before.get(b)) for b in slots]).cast("array<int>")

    own = F.struct(bucket.alias("bucket"), F.lit(0).alias("lent"))
    lent = F.struct(F.get(previous, bucket).alias("bucket"), F.lit(1).alias("lent"))
    seats = F.when(F.get(firsts, bucket) == place, F.array(own, lent)).otherwise(F.array(own))
    in_order = Window.partitionBy("seat.bucket").orderBy("seat.lent", place, *values)
    return (
        docs.select(*docs.columns, F.explode(seats).alias("seat"))
        .withColumn("next", F.lead(F.struct(*values)).over(in_order))
        .where("seat.lent = 0")
        .drop("seat")
    )


def fingerprint_report(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all documents and of an edited text of each.

    The edited text swaps the last half of a document for the beginning of the
    next one. The report tells how alike the fingerprints hold a document and
    its edited text, and a document and the next.
    """
    docs = read_table(spark, tables, "documents").select("doc_id", whole_text().alias("text"))
    docs = docs.withColumn("sketch", sketch(F.col("text")))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(
        F.substring(F.col("text"), F.lit(1), F.length("text") - half), F.substring(F.col("next.text"), F.lit(1), half)
    )
    found = with_next(docs, "doc_id", ["text", "sketch"]).select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), "sketch", F.col("next.sketch").alias("after"), edited.alias("edited")
    )
    found = found.withColumn("edited_sketch", sketch(F.col("edited")))
    return found.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("sketch")).alias("fingerprint"),
        as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("after")).alias("near_next"),
        distinct_shingles(F.col("sketch")).alias("distinct_shingles"),
        containment(F.col("edited_sketch"), F.col("sketch")).alias("edited_contained"),
    )
