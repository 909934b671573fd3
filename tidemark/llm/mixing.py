"""Mixing sources to target weights with hash-threshold histograms.

Each source gets a budget of words. Whole passes over the source use up most of
it; what is left over goes to the documents whose hash lies below a threshold.
The threshold comes from a histogram of words by source and hash bucket. Only
the bucket in which the budget ends is split again, so nothing is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.corpus import WORD, cut, read_table, whole_text

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_REPEATS = 2
#: Hash bits that name a bucket of the first histogram, and of the second.
BITS = 10
#: Up to this many sources, the table of thresholds is broadcast.
MAX_BROADCAST_SOURCES = 100_000


def mix_plan(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """One row per source: (source, source_size, target, passes, threshold).

    ``passes`` is how often every document is taken. Documents whose bucket
    (``mix_bucket``) lies below ``threshold`` are taken once more.
    """
    rows = docs.select(F.col("source").alias("source"), _size(docs).alias("size"), mix_bucket(docs).alias("bucket"))
    coarse = cut(
        rows.groupBy("source", F.shiftright("bucket", BITS).alias("coarse")).agg(F.sum("size").alias("size"))
    )
    budgets = _targets(coarse.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, max_repeats)
    budgets = budgets.withColumn(
        "passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    ).withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))

    # The coarse bucket in which the rest of the budget ends, with the words below it.
    below = F.sum("size").over(Window.partitionBy("source").orderBy("coarse")) - F.col("size")
    edge = (
        coarse.withColumn("below", below)
        .join(budgets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
        .where((F.col("below") <= F.col("rest")) & (F.col("rest") < F.col("below") + F.col("size")))
        .select("source", "coarse", "below")
    )
    edge = _small(cut(edge))
    fine = (
        rows.join(
            edge.withColumnsRenamed({"source": "s", "coarse": "c"}),
            F.col("source").eqNullSafe(F.col("s")) & (F.shiftright("bucket", BITS) == F.col("c")),
        )
        .groupBy("source", "bucket", "below")
        .agg(F.sum("size").alias("size"))
    )
    # Cut where the words taken come nearest to the budget: before or after each fine bucket.
    taken = F.col("below") + F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
    cuts = fine.select("source", "below", F.col("bucket").alias("last"), taken.alias("taken"), F.col("size").alias("own"))
    cuts = cuts.select(
        "source",
        F.explode(
            F.array(
                F.struct((F.col("last") + 1).alias("threshold"), F.col("taken").alias("taken")),
                F.struct(F.col("last").alias("threshold"), (F.col("taken") - F.col("own")).alias("taken")),
            )
        ).alias("cut"),
    )
    best = (
        cuts.join(budgets.select(F.col("source").alias("s"), "rest"), F.col("source").eqNullSafe(F.col("s")))
        .groupBy("source")
        .agg(F.min_by("cut.threshold", F.struct(F.abs(F.col("cut.taken") - F.col("rest")), "cut.threshold")).alias("threshold"))
        .withColumnRenamed("source", "s")
    )
    return budgets.join(best, F.col("source").eqNullSafe(F.col("s")), "left").select(
        "source", "source_size", "target", "passes", F.coalesce("threshold", F.lit(0)).alias("threshold")
    )


def _targets(sources: DataFrame, weights: tuple[int, ...], share: float, max_repeats: int) -> DataFrame:
    """Budgets by weight, none above ``max_repeats`` times its source.

    A source gets ``level * weight`` words or its ceiling. With the sources in
    order of ceiling per weight, the first k of them at their ceiling give a
    lower bound of the level for every k; the highest bound is the level.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = sources.withColumn(
        "weight",
        F.element_at(
            F.array(*map(F.lit, weights)),
            ((F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1).cast("int"),
        ),
    ).withColumn("ceiling", F.col("source_size") * float(max_repeats))
    by_ceiling = Window.orderBy(F.col("ceiling") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_ceiling.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("ceiling").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(by_ceiling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (
        ranked.withColumn("bound", level)
        .withColumn("target", F.least(F.max("bound").over(everything) * F.col("weight"), F.col("ceiling")))
        .select("source", "source_size", "target")
    )


def mix_bucket(docs: DataFrame) -> Column:
    """The document's hash bucket, from its id and text; equal rows share one."""
    return F.shiftrightunsigned(F.xxhash64(docs["doc_id"], docs["text"]), 64 - 2 * BITS)


def _size(docs: DataFrame) -> Column:
    return F.regexp_count(whole_text(docs["text"]), F.lit(WORD)).cast("long")


def _small(table: DataFrame) -> DataFrame:
    """A table of one row per source, broadcast where its checked size allows."""
    return F.broadcast(table) if table.count() <= MAX_BROADCAST_SOURCES else table


def _with_copies(docs: DataFrame, keep: list[Column]) -> DataFrame:
    plan = _small(cut(mix_plan(docs))).withColumnRenamed("source", "s")
    # Only named columns meet the plan, so those of the documents can't clash with it.
    rows = docs.select(*keep, docs["source"].alias("own_source"), mix_bucket(docs).alias("own_bucket"))
    copies = F.least(F.col("passes") + (F.col("own_bucket") < F.col("threshold")).cast("int"), F.lit(MAX_REPEATS))
    return rows.join(plan, F.col("own_source").eqNullSafe(F.col("s"))).withColumn("copies", copies.cast("long"))


def mix_sources(docs: DataFrame) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, each row as often as the mix takes it.

    Sources weigh 5, 2, 1 and so on in code-point order, a null source last, and
    share 1.5 times the words of the corpus. No row comes more than twice. Equal
    rows are taken alike; an empty table gives an empty one. Other columns,
    whatever their names, pass through.
    """
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    return _with_copies(docs, [row]).select("row", F.explode(F.array_repeat("row", F.col("copies").cast("int"))).alias("copy")).select("copy.*")


def mix_report(spark: SparkSession, tables: str) -> DataFrame:
    """How many words the mix takes from each document, beside its source's size and target."""
    docs = read_table(spark, tables, "documents").select("doc_id", "source", "text")
    return _with_copies(docs, [docs["doc_id"], _size(docs).alias("size")]).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
