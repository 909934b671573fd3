"""Finding and removing personal data, and the terms that give it away.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers. Other
words can still tell whose they are: a name that keeps standing next to one phone
number reveals that number wherever it occurs. How much a term reveals is taken from
the whole corpus. It is the pointwise mutual information of the term and the protected
value, as a share of the value's own information: 1 if the value always comes with the
term, 0 if they have nothing to do with each other. Terms above one threshold are
generalised to the kind of data they point to, above another they are removed.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import cut, key_filter, may_hold, read_table, whole_text

KINDS = ("email", "ip", "card", "phone")
TERM = "term"

#: What may stand before and after the @ of an address.
LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Digit runs are taken whole, so that a very long one is read only once.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGITS = re.compile(r"[^0-9]+")
WORD = re.compile(r"[^\W\d_]+")

#: Words on either side of a protected value that count as its context.
REACH = 8
#: Contexts that differ, and documents, that must show a term beside a value; no single context may make up over half.
LEAST_CONTEXTS = 3
GENERALISE = 0.9
REMOVE = 0.97
#: Words of which a task keeps counts, or filter answers, at a time.
REMEMBERED = 300_000


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """The patterns' finds in code points, by start and then kind: (start, end, number of the kind)."""
    found = []
    at, last = text.find("@"), 0
    while at >= 0:
        start = at
        while start > last and LOCAL.match(text, start - 1, start):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        last = domain.end() if domain else at + 1
        if domain:
            found.append((start, last, 0))
        at = text.find("@", last)
    if any(map(text.__contains__, "0123456789")):
        for m in IP.finditer(text):
            if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split(".")):
                found.append((*m.span(), 1))
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 14:
                digits = NOT_DIGITS.sub("", m[0])
                if 14 <= len(digits) <= 19 and luhn(digits):
                    found.append((*m.span(), 2))
        if "+" in text:
            found += [(*m.span(), 3) for m in PHONE.finditer(text) if 10 <= len(NOT_DIGITS.sub("", m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], s[2]))


def joined_spans(spans: list[tuple[int, int, int]]) -> list[list[int]]:
    """The stretches that spans cover, overlapping ones put together, named by the first: [start, end, kind]."""
    found: list[list[int]] = []
    for start, end, kind in spans:
        if found and start < found[-1][1]:
            found[-1][1] = max(found[-1][1], end)
        else:
            found.append([start, end, kind])
    return found


def free_words(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, str]]:
    """The words outside all spans, lower-cased: (start, end, word)."""
    covered, words, at = joined_spans(spans), [], 0
    for m in WORD.finditer(text):
        while at < len(covered) and covered[at][1] <= m.start():
            at += 1
        if at == len(covered) or m.end() <= covered[at][0]:
            words.append((*m.span(), m[0].lower()))
    return words


def contexts(text: str, spans: list[tuple[int, int, int]], words: list[tuple[int, int, str]]) -> dict[tuple[str, str, int], int]:
    """The terms near each protected value: (term, value, kind), with a mark of the context.

    The mark is one word of the context, chosen by hash, so copies of a passage with a
    few changes mostly share it.
    """
    found: dict[tuple[str, str, int], int] = {}
    starts = [w[0] for w in words]
    for start, end, kind in spans:
        at = bisect_left(starts, start)
        near = {w for _, _, w in words[max(0, at - REACH) : at + REACH]}
        marks = sorted(crc32(w.encode("utf-8", "surrogatepass")) for w in near)
        for term in near:
            own = marks[0] == crc32(term.encode("utf-8", "surrogatepass"))
            found.setdefault((term, text[start:end].lower(), kind), marks[min(own, len(marks) - 1)])
    return found


SEEN = pa.schema([("term", pa.string()), ("value", pa.string()), ("kind", pa.int32()), ("context", pa.int64()), ("n", pa.int64())])


def _observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Document counts of terms, of values, of both together by context, and of all: the columns that don't apply are null."""

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), SEEN)], schema=SEEN)

    documents, counts = 0, Counter()
    for batch in batches:
        rows = []
        for text in batch.column(0).to_pylist():
            spans = base_spans(text)
            if spans:
                words = free_words(text, spans)
                rows += [(*k, mark, 1) for k, mark in contexts(text, spans, words).items()]
                rows += [(None, value, kind, None, 1) for value, kind in {(text[a:b].lower(), k) for a, b, k in spans}]
                counts.update({w for _, _, w in words})
            else:
                counts.update(set(WORD.findall(text.lower())))
            if len(counts) > REMEMBERED:
                yield table([(term, None, None, None, n) for term, n in counts.items()])
                counts.clear()
        documents += len(batch)
        if rows:
            yield table(rows)
    yield table([(term, None, None, None, n) for term, n in [*counts.items(), (None, documents)]])


def revealing_terms(docs: DataFrame, least: float = GENERALISE) -> DataFrame:
    """Terms that reveal a protected value: (term, kind, share), from counts over all documents.

    ``kind`` numbers the kind of the value that the term reveals most of, ``share`` says
    how much. A term must stand near the value in at least three different contexts;
    copies of one passage are no evidence.
    """
    counted = docs.select(whole_text(docs["text"]).alias("text")).mapInArrow(_observe, "term string, value string, kind int, context long, n long")
    counted = counted.groupBy("term", "value", "kind", "context").agg(F.sum("n").alias("n"))
    # A term in fewer documents can't have enough contexts.
    seen = cut(counted.where(F.col("term").isNull() | F.col("value").isNotNull() | (F.col("n") >= LEAST_CONTEXTS)))
    documents = seen.where("term IS NULL AND value IS NULL").agg(F.sum("n")).head()[0] or 0
    together = (
        seen.where("term IS NOT NULL AND value IS NOT NULL")
        .groupBy("term", "value", "kind")
        .agg(F.sum("n").alias("both"), F.max("n").alias("largest"), F.count("*").alias("contexts"))
        .where((F.col("contexts") >= LEAST_CONTEXTS) & (F.col("largest") * 2 <= F.col("both")))
    )
    terms = seen.where("value IS NULL AND term IS NOT NULL").select("term", F.col("n").alias("term_n"))
    values = seen.where("term IS NULL AND value IS NOT NULL").select("value", "kind", F.col("n").alias("value_n"))
    own = F.log(F.lit(float(documents)) / F.col("value_n"))
    share = F.when(own > 0, 1 - F.log(F.col("term_n") / F.col("both")) / own).otherwise(0.0)
    found = together.join(terms, "term").join(values, ["value", "kind"]).select("term", "kind", share.alias("share"))
    return found.where(F.col("share") >= least).groupBy("term").agg(F.max_by("kind", F.struct("share", -F.col("kind"))).alias("kind"), F.max("share").alias("share"))


def _hashes(terms: np.ndarray) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(t.encode("utf-8", "surrogatepass")) for t in terms), np.uint64, len(terms))


def _text_key(text: Column) -> list[Column]:
    return [F.xxhash64(text).alias("h"), F.xxhash64(F.lit("text"), text).alias("g")]


def _with_terms(docs: DataFrame, kept: list[Column], terms: DataFrame) -> DataFrame:
    """The kept columns, and ``terms``: the places of revealing terms, in order, or null without any."""
    spark = docs.sparkSession
    table = spark.sparkContext.broadcast(key_filter(terms.select("term"), _hashes))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, bool] = {}
        for batch in batches:
            rows = []
            for h, g, text in zip(batch["h"], batch["g"], batch["text"]):
                if not table.value.any():
                    break
                distinct = set(WORD.findall(text.lower()))
                if len(known) > REMEMBERED:
                    known.clear()
                new = [w for w in distinct if w not in known]
                known.update(zip(new, may_hold(table.value, _hashes(new)).tolist()))
                if any(map(known.__getitem__, distinct)):
                    # Lower-casing a whole text and its words one by one can differ, so each word is asked for anew.
                    places = free_words(text, base_spans(text))
                    passed = may_hold(table.value, _hashes([w for _, _, w in places]))
                    rows += [(h, g, *place) for place, ok in zip(places, passed) if ok]
            yield pd.DataFrame(rows, columns=["h", "g", "start", "end", "term"])

    text = whole_text(docs["text"])
    places = docs.select(*_text_key(text), text.alias("text")).mapInPandas(find, "h long, g long, start int, end int, term string")
    found = places.distinct().join(terms, "term").groupBy("h", "g").agg(F.sort_array(F.collect_list(F.struct("start", "end", "kind", "share"))).alias("terms"))
    return docs.select(*kept, *_text_key(text)).join(found, ["h", "g"], "left").drop("h", "g")


def sanitise(docs: DataFrame, generalise: float = GENERALISE, remove: float = REMOVE) -> DataFrame:
    """The documents without personal data; all other columns as they were.

    Found data give way to their kind, such as ``[email]``. Terms that reveal at least
    the share ``generalise`` of a value become ``[near email]`` and the like, from
    ``remove`` on they go. A null text stays null, an empty one empty. Rows that repeat
    are all kept. Other columns, whatever their names, pass through.
    """
    terms = cut(revealing_terms(docs, generalise))
    found = _with_terms(docs, [F.struct(*[docs[c] for c in docs.columns]).alias("row")], terms)

    @F.pandas_udf("string")
    def clean(texts: pd.Series, terms: pd.Series) -> pd.Series:
        done = []
        for text, places in zip(texts, terms):
            if text is None:
                done.append(None)
                continue
            spans = [(a, b, f"[{KINDS[k]}]") for a, b, k in joined_spans(base_spans(text))]
            for p in places if places is not None else ():
                spans.append((p["start"], p["end"], "" if p["share"] >= remove else f"[near {KINDS[p['kind']]}]"))
            parts, at = [], 0
            for start, end, instead in sorted(spans):
                parts += [text[at:start], instead]
                at = end
            done.append("".join(parts) + text[at:])
        return pd.Series(done, dtype=object)

    return found.select(F.col("row").withField("text", clean(F.col("row.text"), F.col("terms"))).alias("row")).select("row.*")


def personal_data(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Where personal data stand: the columns of ``keep``, counts by kind, ``base_sha256`` and ``spans``.

    Spans read ``kind:start:end`` in code points, the end exclusive, in order of start
    and joined by commas. The digest covers those of the patterns, ``spans`` also holds
    revealing terms, as ``term``. A null text counts as empty and has none.
    """
    counts = ", ".join(f"n_{k} long" for k in KINDS)

    @F.pandas_udf(f"{counts}, base_sha256 string, base array<struct<start: int, kind: int, end: int>>")
    def report(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for base in map(base_spans, texts):
            named = ",".join(f"{KINDS[k]}:{a}:{b}" for a, b, k in base)
            kinds = [k for _, _, k in base]
            rows.append((*map(kinds.count, range(len(KINDS))), hashlib.sha256(named.encode()).hexdigest(), [{"start": a, "kind": k, "end": b} for a, b, k in base]))
        return pd.DataFrame(rows, columns=[*(f"n_{k}" for k in KINDS), "base_sha256", "base"])

    kept = [docs[c].alias(f"kept{i}") for i, c in enumerate(keep)]
    found = _with_terms(docs, [*kept, report(whole_text(docs["text"])).alias("s")], cut(revealing_terms(docs)))
    more = F.transform("terms", lambda t: F.struct(t["start"].alias("start"), F.lit(len(KINDS)).alias("kind"), t["end"].alias("end")))
    every = F.when(F.col("terms").isNull(), F.col("s.base")).otherwise(F.sort_array(F.concat("s.base", more)))
    names = F.array(*map(F.lit, (*KINDS, TERM)))
    spans = F.array_join(F.transform(every, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    return found.select(*[F.col(f"kept{i}").alias(c) for i, c in enumerate(keep)], *[f"s.n_{k}" for k in KINDS], "s.base_sha256", spans.alias("spans"))


def personal_data_report(spark: SparkSession, tables: str) -> DataFrame:
    """The personal data in every document."""
    return personal_data(read_table(spark, tables, "documents"), ["doc_id"])
