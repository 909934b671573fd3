"""Scoring texts with a Katz backoff model of word pairs.

The model's tables are partitioned by word and by context, and texts travel to
them: documents are read in blocks, each block sends every table partition the
tokens it asks about, and gets back one sum a document. Tokens travel as packed
arrays, so a partition is a few large rows rather than millions of small ones.

Pair counts are discounted by Good and Turing's estimate. What the discounts free
goes to the words not seen after a context, in proportion to the single-word
level, where every word has its own count. Those counts are a table partitioned by
word. Each partition of pairs asks it for the words it holds, so no task needs the
whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import cut, fold, read_table, whole_text

#: Characters of text in a block, and for each table partition.
BLOCK_CHARS = 16_000_000
PARTITION_CHARS = 24_000_000
CLASS_BITS = 16
#: About so many of the most frequent words are spread over all partitions as contexts.
FREQUENT = 4096
#: Pair counts up to this one are discounted.
DISCOUNTED = 5
BEGIN, END = np.uint64(1), np.uint64(2)
MIX = np.uint64(0x9E3779B97F4A7C15)
REMEMBERED = 400_000


def pack(values: np.ndarray) -> bytes:
    """An array as compressed bytes, the first bytes of all values before the second ones."""
    return zstandard.ZstdCompressor(level=1).compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes())


def unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


class Block(NamedTuple):
    """The tokens of some documents: word hashes, and the document each belongs to."""

    name: int
    tokens: np.ndarray
    owner: np.ndarray
    train: np.ndarray
    rows: pd.DataFrame


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word, 3) | 4  # below 4 are the marks
        return value


def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[Block]:
    """Cuts a task's rows into blocks; a retried task cuts the same ones."""
    hashes, name = WordHashes(), TaskContext.get().partitionId() << 32
    for batch in batches:
        sizes = batch["text"].str.len().to_numpy()
        for _, rows in batch.groupby(np.cumsum(sizes) // BLOCK_CHARS):
            found = []
            for text in rows["text"]:
                words = text.encode().lower().split()
                found.append(np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)))
                found.append(np.array([END]))
            counts = np.array([len(w) + 1 for w in found[::2]])
            owner = np.repeat(np.arange(len(rows), dtype=np.uint16 if len(rows) < 65536 else np.uint32), counts)
            yield Block(name, np.concatenate(found), owner, rows["train"].to_numpy(bool), rows)
            name += 1


SENT = (
    "part long, block long, train binary, wide boolean, keys binary, runs binary, following binary, owner binary, "
    "ids array<long>, marks array<long>"
)


def _send(block: Block, keys: np.ndarray, part: np.ndarray, following: np.ndarray | None) -> pd.DataFrame:
    """One row for each partition: its keys, their runs, and what goes with every token.

    A last row, in a partition of its own, names the block's documents.
    """
    order = np.argsort(part << np.uint64(48) | keys >> np.uint64(16), kind="stable")
    part, keys, owner = part[order], keys[order], block.owner[order]
    following = following[order] if following is not None else None
    edges = np.r_[0, np.flatnonzero(np.diff(part)) + 1, len(part)]
    rows, wide, train = [], block.owner.itemsize > 2, pack(block.train)
    for a, b in zip(edges[:-1], edges[1:]):
        starts = np.r_[0, np.flatnonzero(np.diff(keys[a:b])) + 1]
        runs = np.diff(np.r_[starts, b - a]).astype(np.uint32)
        later = pack(following[a:b]) if following is not None else None
        rows.append((int(part[a]), block.name, train, wide, pack(keys[a:b][starts]), pack(runs), later, pack(owner[a:b]), None, None))
    ids = [None if pd.isna(i) else int(i) for i in block.rows["doc_id"]]
    rows.append((-1 - block.name, block.name, *[None] * 6, ids, block.rows["mark"].tolist()))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in SENT.split(", ")])


def _received(rows: pd.DataFrame) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, bytes]]:
    for r in rows.sort_values("block").itertuples():
        owner = unpack(r.owner, np.uint32 if r.wide else np.uint16)
        yield r.block, unpack(r.keys, np.uint64), unpack(r.runs, np.uint32).astype(np.int64), unpack(r.train, np.bool_), owner, r.following


class Words(NamedTuple):
    """The single-word level of some words: those seen in training, in order, with their counts."""

    seen: np.ndarray
    counts: np.ndarray
    total: float

    @classmethod
    def read(cls, rows: pd.DataFrame, total: float) -> Words:
        rows = rows[rows["words"].notna()]
        seen = np.concatenate([np.zeros(0, np.uint64), *(unpack(w, np.uint64) for w in rows["words"])])
        counts = np.concatenate([np.zeros(0, np.int64), *(unpack(c, np.int64) for c in rows["counts"])])
        order = np.argsort(seen)
        return cls(seen[order], counts[order], total)

    def count(self, words: np.ndarray) -> np.ndarray:
        if not len(self.seen):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.seen, words), len(self.seen) - 1)
        return np.where(self.seen[at] == words, self.counts[at], 0)

    def chance(self, words: np.ndarray) -> np.ndarray:
        """Each word's chance; half a count is added to every word, and to one unseen word."""
        return (self.count(words) + 0.5) / self.total


SHORT = ~np.uint64((1 << 20) - 1)


SCORED = ["block", "sums", "ids", "marks"]
COUNTED = ["block", "sums", "known", "tokens", "ids", "marks", "part", "words", "counts", "trained", "kinds", "frequent"]


def _names(rows: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    """The rows that name a block's documents, passed on with nulls in the other columns."""
    return pd.DataFrame({c: rows[c] if c in ("block", "ids", "marks") else None for c in columns})


def count_words(parts: int):
    """For a partition of the word table: sums for each block's documents, and the counts of its words."""

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        if rows["part"].iloc[0] < 0:
            return _names(rows, COUNTED)
        found = list(_received(rows))
        words, place = np.unique(np.concatenate([f[1] for f in found]), return_inverse=True)
        counts, at = np.zeros(len(words)), 0
        for _, keys, runs, train, owner, _ in found:
            trained = np.add.reduceat(train[owner].astype(np.int64), np.r_[0, np.cumsum(runs)[:-1]])
            np.add.at(counts, place[at : at + len(keys)], trained)
            at += len(keys)
        out, at = [], 0
        for name, keys, runs, train, owner, _ in found:
            each = np.repeat(counts[place[at : at + len(keys)]], runs)
            at += len(keys)
            n = len(train)
            sums = [np.bincount(owner, w, minlength=n) for w in (np.log10(each + 0.5), each > 0, None)]
            out.append((name, *map(pack, sums[:1]), *(pack(x.astype(np.uint32)) for x in sums[1:]), *[None] * 8))
        words, counts = words[counts > 0] & SHORT, counts[counts > 0].astype(np.int64)
        top = np.argsort(-counts, kind="stable")[: -(-FREQUENT // parts)]
        table = (int(rows["part"].iloc[0]), pack(words), pack(counts), int(counts.sum()), len(words), words[top].view(np.int64).tolist())
        out.append((-1, *[None] * 5, *table))
        return pd.DataFrame(out, columns=COUNTED)

    return count


def ask_for_words(parts: int):
    """For a partition of pairs, the distinct words in it, by the partition of the word table."""

    def ask(rows: pd.DataFrame) -> pd.DataFrame:
        if rows["part"].iloc[0] < 0:
            return pd.DataFrame({"holder": [], "part": [], "asked": []}, dtype=object)
        words = np.unique(np.concatenate([unpack(f, np.uint64) for f in rows["following"]]))
        holder = (words >> np.uint64(64 - CLASS_BITS)) % np.uint64(parts)
        order = np.argsort(holder, kind="stable")
        holders, first = np.unique(holder[order], return_index=True)
        asked = [pack(w) for w in np.split(words[order], first[1:])]
        return pd.DataFrame({"holder": holders.astype(np.int64), "part": int(rows["part"].iloc[0]), "asked": asked})

    return ask


def answer(asked: pd.DataFrame, table: pd.DataFrame) -> pd.DataFrame:
    """What a partition of the word table knows of the words that partitions of pairs ask for."""
    known, out = Words.read(table, 1.0), []
    for part, data in zip(asked["part"], asked["asked"]):
        words = unpack(data, np.uint64)
        counts = known.count(words)
        out.append((part, pack(words[counts > 0]), pack(counts[counts > 0])))
    return pd.DataFrame(out, columns=["part", "words", "counts"])


def pair_counts(rows: pd.DataFrame, words: Words):
    """All pairs in a partition: for each token its pair and context, with the pairs' training counts."""
    found = list(_received(rows))
    # The tokens' contexts and words are unpacked twice rather than kept while the pairs are sorted.
    key = np.concatenate([np.repeat(f[1], f[2]) for f in found])
    key *= MIX
    key ^= np.concatenate([unpack(f[5], np.uint64) for f in found]) * np.uint64(0xC2B2AE3D27D4EB4F)
    order = np.argsort(key)
    key = key[order]
    new = np.r_[True, key[1:] != key[:-1]]
    del key
    pair = np.empty(len(order), np.int32)
    pair[order] = np.cumsum(new, dtype=np.int32) - 1
    first = order[new]
    del order, new
    count = np.bincount(pair, np.concatenate([f[3][f[4]] for f in found]), minlength=len(first))
    contexts, of_pair = np.unique(np.concatenate([np.repeat(f[1], f[2]) for f in found])[first], return_inverse=True)
    chance = words.chance(np.concatenate([unpack(f[5], np.uint64) for f in found])[first])
    return found, pair, count, contexts, of_pair, chance


def _sums(count: np.ndarray, of_pair: np.ndarray, chance: np.ndarray, n: int) -> np.ndarray:
    """Per context: pairs seen 1, 2, ... times, tokens of pairs seen more often, and the seen words' chances."""
    kinds = [np.bincount(of_pair, count == r, minlength=n) for r in range(1, DISCOUNTED + 1)]
    many = np.bincount(of_pair, np.where(count > DISCOUNTED, count, 0), minlength=n)
    return np.stack([*kinds, many, np.bincount(of_pair, np.where(count > 0, chance, 0), minlength=n)], axis=1)


def discounts(n: np.ndarray) -> np.ndarray:
    """Katz's discounts for counts 1 to ``DISCOUNTED``, from how many pairs occur 1, 2, ... times."""
    r = np.arange(1, DISCOUNTED + 1)
    with np.errstate(all="ignore"):
        over = (DISCOUNTED + 1) * n[DISCOUNTED] / n[0]
        found = ((r + 1) * n[1:] / n[:-1] / r - over) / (1 - over)
    return np.where(np.isfinite(found) & (found > 0) & (found < 1), found, r / (r + 0.5))


def contexts_of_frequent_words(frequent: np.ndarray, total: float):
    """Statistics of a partition: (context, numbers), -1 for how often pair counts occur."""

    def collect(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or rows["part"].iloc[0] < 0:
            return pd.DataFrame({"context": [], "numbers": []}, dtype=object)
        _, _, count, contexts, of_pair, chance = pair_counts(rows, Words.read(known, total))
        sums = _sums(count, of_pair, chance, len(contexts))
        out = [(-1, [float((count == r).sum()) for r in range(1, DISCOUNTED + 2)] + [0.0])]
        shared = np.flatnonzero(np.isin(contexts & SHORT, frequent))
        out += [(int(contexts[i : i + 1].view(np.int64)[0]), sums[i].tolist()) for i in shared]
        return pd.DataFrame(out, columns=["context", "numbers"])

    return collect


def score_pairs(frequent: np.ndarray, total: float):
    """For a partition of the pair table, each block's sums of log chances by document."""

    def score(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or rows["part"].iloc[0] < 0:
            return _names(rows, SCORED)
        table = {s["context"]: np.array(s["numbers"]) for s in known["statistics"].dropna().iloc[0]}
        found, pair, count, contexts, of_pair, chance = pair_counts(rows, Words.read(known, total))
        sums = _sums(count, of_pair, chance, len(contexts))
        for i in np.flatnonzero(np.isin(contexts & SHORT, frequent)):
            sums[i] = table[int(contexts[i : i + 1].view(np.int64)[0])]
        r = np.arange(1, DISCOUNTED + 1)
        cuts = discounts(table[-1][: DISCOUNTED + 1])
        tokens = sums[:, :DISCOUNTED] @ r + sums[:, DISCOUNTED] + 0.5  # half a token is kept for unseen words
        free = 1 - (sums[:, :DISCOUNTED] @ (r * cuts) + sums[:, DISCOUNTED]) / tokens
        backoff = free / np.maximum(1 - sums[:, DISCOUNTED + 1], 1e-12)
        kept = np.where(count <= DISCOUNTED, np.r_[1, cuts][np.minimum(count, DISCOUNTED).astype(int)], 1) * count
        log = np.log10(np.where(count > 0, kept / tokens[of_pair], backoff[of_pair] * chance))
        out, at = [], 0
        for name, _, _, train, owner, _ in found:
            out.append((name, pack(np.bincount(owner, log[pair[at : at + len(owner)]], minlength=len(train))), None, None))
            at += len(owner)
        return pd.DataFrame(out, columns=SCORED)

    return score


def add_up(rows: pd.DataFrame) -> pd.DataFrame:
    """A block's documents with what all partitions say of them."""
    own = rows[rows["ids"].notna()].iloc[0]
    out = {"doc_id": pd.array(own["ids"], "Int64"), "mark": own["marks"]}
    for name, kind in (("tokens", np.uint32), ("known", np.uint32), ("sums", np.float64)):
        if name in rows:
            out[name] = sum(unpack(x, kind).astype(np.float64) for x in rows[name].dropna())
    return pd.DataFrame(out)


def score_texts(docs: DataFrame) -> DataFrame:
    """Scores of all texts, learnt from those marked to train on.

    ``docs`` has the columns doc_id, text and train. The result has a row for each:
    doc_id, n_tokens, n_known, train_tokens, base_score and score. A null text counts
    as empty; an empty text has one token, its end. Repeated rows are scored alike.
    """
    text = whole_text(docs["text"])
    docs = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("mark"), "train")
    size = docs.agg(F.sum(F.length("text") + 1)).head()[0] or 0
    parts = int(min(1 << CLASS_BITS, max(1, -(-size // PARTITION_CHARS))))

    def send_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks(batches):
            yield _send(block, block.tokens, (block.tokens >> np.uint64(64 - CLASS_BITS)) % np.uint64(parts), None)

    found = cut(
        docs.mapInPandas(send_words, SENT)
        .groupBy("part")
        .applyInPandas(
            count_words(parts),
            "block long, sums binary, known binary, tokens binary, ids array<long>, marks array<long>, "
            "part long, words binary, counts binary, trained long, kinds long, frequent array<long>",
        )
    )
    table = found.where("block = -1")
    held = table.select("trained", "kinds", "frequent").collect()
    trained = sum(r.trained for r in held)
    total = trained + 0.5 * (sum(r.kinds for r in held) + 1)
    frequent = np.array(sorted(w for r in held for w in r.frequent), np.int64).view(np.uint64)

    def send_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks(batches):
            before = np.r_[BEGIN, block.tokens[:-1]]
            before[before == END] = BEGIN
            part = before >> np.uint64(64 - CLASS_BITS)
            spread = np.isin(before & SHORT, frequent)
            part[spread] = (before[spread] ^ block.tokens[spread]) * MIX >> np.uint64(40)
            yield _send(block, before, part % np.uint64(parts), block.tokens & SHORT)

    pairs = docs.mapInPandas(send_pairs, SENT)
    asked = pairs.groupBy("part").applyInPandas(ask_for_words(parts), "holder long, part long, asked binary")
    table = table.select("part", "words", "counts")
    known = asked.groupBy("holder").cogroup(table.groupBy("part")).applyInPandas(answer, "part long, words binary, counts binary")
    numbers = [F.sum(F.col("numbers")[i]) for i in range(DISCOUNTED + 2)]
    statistics = (
        pairs.groupBy("part")
        .cogroup(known.groupBy("part"))
        .applyInPandas(contexts_of_frequent_words(frequent, total), "context long, numbers array<double>")
    )
    statistics = statistics.groupBy("context").agg(F.array(*numbers).alias("numbers"))
    statistics = statistics.agg(F.collect_list(F.struct("context", "numbers")).alias("statistics"))
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part")
    scored = (
        pairs.groupBy("part")
        .cogroup(known.unionByName(statistics.select(every_part, "statistics"), allowMissingColumns=True).groupBy("part"))
        .applyInPandas(score_pairs(frequent, total), "block long, sums binary, ids array<long>, marks array<long>")
    )
    base = found.where("block >= 0").select("block", "sums", "known", "tokens", "ids", "marks")
    base = base.groupBy("block").applyInPandas(add_up, "doc_id long, mark long, tokens double, known double, sums double")
    score = scored.groupBy("block").applyInPandas(add_up, "doc_id long, mark long, sums double")
    score = score.select(F.col("doc_id").alias("id"), F.col("mark").alias("m"), F.col("sums").alias("score")).dropDuplicates(["id", "m"])
    return base.join(score, base["doc_id"].eqNullSafe(score["id"]) & (base["mark"] == score["m"])).select(
        "doc_id",
        F.col("tokens").cast("long").alias("n_tokens"),
        F.col("known").cast("long").alias("n_known"),
        F.lit(int(trained)).cast("long").alias("train_tokens"),
        (F.col("sums") - F.col("tokens") * float(np.log10(total))).alias("base_score"),
        "score",
    )


def perplexity_report(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of all documents by a model of four fifths of them, the others marked as held out."""
    docs = read_table(spark, tables, "documents")
    held_out = fold("doc_id", 5) == 1
    scored = score_texts(docs.select("doc_id", "text", (~held_out).alias("train")))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
