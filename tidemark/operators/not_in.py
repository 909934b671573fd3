"""``NOT IN`` as a null-aware anti join on a key.

``WHERE key NOT IN (SELECT key FROM right)`` follows SQL's three-valued logic:

* ``right`` has no rows: every left row qualifies, NULL keys included;
* ``right`` holds a NULL key: no left row qualifies;
* otherwise: left rows whose key is not NULL and equals no right key.

Spark plans a literal ``NOT IN`` subquery as a null-aware anti join that
broadcasts the whole right side with no size check. Here the right side is
every key ever backed up, so instead the rule is built from an ordinary
equi-join (which shuffles and spills like any join) and one scalar subquery,
``not_in_case``, that tells the three cases apart.

When few rows of a large left side qualify (a month's new rows against years
of backup), ``not_in_by_keys`` and ``not_exists_by_keys`` first find the
qualifying keys from the key columns alone, then pick those rows with a semi
join that broadcasts the key set only after its size is counted.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The three outcomes of NOT IN, by the state of the subquery's keys.
RIGHT_EMPTY = 0
RIGHT_PLAIN = 1
RIGHT_HAS_NULL = 2


def not_in_case(right_keys: DataFrame, key: str) -> Column:
    """Scalar subquery: which of the three ``NOT IN`` cases ``right_keys`` is in."""
    k = F.col(key)
    return right_keys.agg(
        F.when(F.count(F.lit(1)) == 0, F.lit(RIGHT_EMPTY))
        .when(F.count_if(k.isNull()) > 0, F.lit(RIGHT_HAS_NULL))
        .otherwise(F.lit(RIGHT_PLAIN))
        .alias("not_in_case")
    ).scalar()


def distinct_keys(df: DataFrame, key: str, alias: str = "_key") -> DataFrame:
    """Distinct non-NULL keys of ``df``; the partial aggregate collapses hot keys before the shuffle."""
    return df.select(F.col(key).alias(alias)).where(F.col(alias).isNotNull()).distinct()


def not_in(left: DataFrame, right: DataFrame, key: str, right_key: str | None = None) -> DataFrame:
    """Rows of ``left`` whose ``key`` is ``NOT IN`` the keys of ``right`` (SQL semantics).

    Repeated left rows are kept once per occurrence; left columns and their
    order are unchanged. Only the key column of ``right`` is read.
    """
    rk = right_key or key
    right_keys = right.select(F.col(rk).alias("_key"))
    case = not_in_case(right_keys, "_key")
    keys = distinct_keys(right_keys, "_key")
    lk = F.col(key)
    with_key = (
        left.where(lk.isNotNull())
        .join(keys, lk == keys["_key"], "left_anti")
        .where(case != F.lit(RIGHT_HAS_NULL))
    )
    # NULL-key rows never reach the join, so a pile of them cannot skew its shuffle.
    null_key = left.where(lk.isNull()).where(case == F.lit(RIGHT_EMPTY))
    return with_key.unionByName(null_key)


#: Memory that one key takes in a broadcast hash relation, roughly.
KEY_BYTES = 16


def _computed_once(df: DataFrame) -> DataFrame:
    """``df`` checkpointed, which cuts its lineage and survives lost executors.

    Spark removes the files when nothing refers to them any more if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on. Only a session
    that names no checkpoint folder, such as a local one, gets its own.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(context.getConf().get("spark.checkpoint.dir") or tempfile.mkdtemp(prefix="checkpoints-"))
    return df.checkpoint()


def not_in_by_keys(left: DataFrame, right: DataFrame, key: str, bounds: tuple | None = None) -> DataFrame:
    """``not_in`` for a large ``left`` of which few rows qualify, such as a live table and its backup.

    The rows are found as in ``not_exists_by_keys``. Same result as ``not_in``:
    repeats kept, NULL keys only when ``right`` is empty. If the smallest and greatest
    key of ``left`` are given as ``bounds``, only keys of ``right`` between them are compared.
    """
    right_keys = right.select(F.col(key).alias("_key"))
    stats = right_keys.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_key").isNull()).alias("nulls")).first()
    if stats.rows == 0:
        return left
    if stats.nulls > 0:
        return left.where(F.lit(False))
    if bounds:
        right_keys = right_keys.where(F.col("_key").between(*map(F.lit, bounds)))
    return not_exists_by_keys(left, right_keys, key, "_key")


def not_exists_by_keys(left: DataFrame, right: DataFrame, key: str, right_key: str | None = None) -> DataFrame:
    """Rows of ``left`` with a non-NULL ``key`` that no ``right`` key equals, for a large ``left``.

    Only key columns are shuffled to find the absent keys, whose rows are then
    picked out of ``left``. Repeated rows are all kept.
    """
    absent = distinct_keys(left, key).join(distinct_keys(right, right_key or key), "_key", "left_anti")
    return rows_with_keys(left, absent, key)


def rows_with_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of a large ``df`` whose ``key`` is among ``keys`` (a column ``_key``), which are computed once.

    The keys are broadcast if they fit ``spark.sql.autoBroadcastJoinThreshold``,
    so that ``df`` is not shuffled. Spark cannot tell the size of checkpointed
    rows itself, so they are counted.
    """
    keys = _computed_once(keys)
    threshold = df.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    if keys.count() * KEY_BYTES <= threshold:
        keys = F.broadcast(keys)
    return df.join(keys, F.col(key) == keys["_key"], "left_semi")


def not_exists(left: DataFrame, right: DataFrame, key: str, right_key: str | None = None) -> DataFrame:
    """Rows of ``left`` whose ``key`` matches no ``right`` key (``NOT EXISTS``); NULL keys are kept."""
    keys = distinct_keys(right, right_key or key)
    return left.join(keys, F.col(key) == keys["_key"], "left_anti")


def exists_in(left: DataFrame, right: DataFrame, key: str, right_key: str | None = None) -> DataFrame:
    """Rows of ``left`` whose ``key`` equals some non-NULL ``right`` key (``EXISTS``)."""
    keys = distinct_keys(right, right_key or key)
    return left.join(keys, F.col(key) == keys["_key"], "left_semi")
