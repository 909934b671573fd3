"""Finding secrets: fixed patterns, and formats inferred from the credentials they find.

The patterns label credentials in all documents. From a bounded sample of each kind,
and of ordinary long tokens, grammar inference builds probabilistic automata: a prefix
tree of the examples whose states are merged while their statistics agree. Every
long token of every text is then scored by its likelihood under each format, and
becomes a secret if it fits a credential format better than ordinary text.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections import deque
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import read_table, whole_text

KINDS = ("assign", "access", "hex")
#: What marks a credential by its surroundings or its form, and the least length of the secret part.
ASSIGN = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ASSIGN_LENGTH = 12
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: No assignment without one of these; looking for them first is much faster.
HINTS = ("passw", "secret", "token", "api")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")

#: Most examples that a format is learnt from. Longer credentials are cut into examples of this length at most.
MAX_EXAMPLES = 600
LONGEST_EXAMPLE = 128
#: Groups that the tasks' samples are first merged in, so that no task merges those of all others.
MERGING_GROUPS = 1024
#: How sure two states must differ, by Hoeffding's bound, to stay apart.
ALPHA = 0.05
UNSEEN = 1e-4
#: By how much, in nats a character, a secret must fit a credential format better than ordinary text.
MARGIN = 0.25
REMEMBERED = 300_000

#: Characters that formats treat alike, whatever their case.
CLASSES = [("0123456789", "9"), ("abcdefABCDEF", "h"), ("ghijklmnopqrstuvwxyzGHIJKLMNOPQRSTUVWXYZ", "z")]
AS_CLASSES = str.maketrans({c: name for chars, name in CLASSES for c in chars})
WIDTH = {name: math.log(len(chars)) for chars, name in CLASSES}


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """The patterns' secrets in code points, by start and then kind: (start, end, kind)."""
    found = [(m.start(), m.end(), 1) for m in ACCESS.finditer(text)] + [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    lowered = text.lower()
    if any(h in lowered for h in HINTS):
        found += [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_LENGTH]
    return [(a, b, KINDS[k]) for a, b, k in sorted(found, key=lambda s: (s[0], s[2]))]


def overlaps(spans: list[tuple[int, int, str]]) -> Callable[[int, int], bool]:
    """Tells whether a place meets any of the spans, which come in order of their starts."""
    starts, reach = [a for a, _, _ in spans], list(accumulate((b for _, b, _ in spans), max))

    def meets(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return before > 0 and reach[before - 1] > start

    return meets


def in_parts(token: str) -> list[str]:
    """A token cut into equal parts of at most the longest example's length."""
    size = math.ceil(len(token) / math.ceil(len(token) / LONGEST_EXAMPLE))
    return [token[at : at + size] for at in range(0, len(token), size)]


def labelled_examples(text: str) -> Iterator[tuple[str, str]]:
    """The secret parts of a text's credentials by kind, and its ordinary long tokens under an empty kind."""
    base = base_spans(text)
    for start, end, kind in base:
        found = ASSIGN.fullmatch(text, start, end) if kind == "assign" else None
        yield from ((kind, part) for part in in_parts(found[2] if found else text[start:end]))
    meets = overlaps(base)
    yield from (("", part) for m in CANDIDATE.finditer(text) if not meets(m.start(), m.end()) for part in in_parts(m[0]))


class Automaton:
    """A probabilistic automaton over character classes, inferred from examples."""

    def __init__(self, examples: list[str]):
        self.passed, self.ended, self.next = [0], [0], [{}]
        self.steps: list[dict[str, int]] = [{}]  # how often each way out was taken
        for text in examples:
            self._add(text.translate(AS_CLASSES))
        self._merge_states()

    def _add(self, text: str) -> None:
        state = 0
        self.passed[0] += 1
        for symbol in text:
            self.steps[state][symbol] = self.steps[state].get(symbol, 0) + 1
            if symbol not in self.next[state]:
                self.next[state][symbol] = len(self.next)
                for table, new in ((self.passed, 0), (self.ended, 0), (self.next, {}), (self.steps, {})):
                    table.append(new)
            state = self.next[state][symbol]
            self.passed[state] += 1
        self.ended[state] += 1

    def _merge_states(self) -> None:
        """Keeps a core of distinct states; each state next to it joins one that agrees, or the core."""
        core, waiting = [0], deque((0, s) for s in sorted(self.next[0]))
        while waiting:
            source, symbol = waiting.popleft()
            state = self.next[source][symbol]
            if state in core:
                continue
            same = next((c for c in core if self._agree(c, state)), None)
            if same is None:
                core.append(state)
                waiting.extend((state, s) for s in sorted(self.next[state]))
            else:
                self.next[source][symbol] = same
                self._fold(same, state)
                waiting.extend((c, s) for c in core for s in sorted(self.next[c]) if self.next[c][s] not in core and (c, s) not in waiting)

    def _agree(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.passed[a], self.passed[b]
            bound = math.sqrt(0.5 * math.log(2 / ALPHA)) * (n**-0.5 + m**-0.5)
            if abs(self.ended[a] / n - self.ended[b] / m) > bound:
                return False
            for symbol in self.next[a].keys() | self.next[b].keys():
                if abs(self.steps[a].get(symbol, 0) / n - self.steps[b].get(symbol, 0) / m) > bound:
                    return False
                if symbol in self.next[a] and symbol in self.next[b] and bound < 1:
                    pairs.append((self.next[a][symbol], self.next[b][symbol]))
        return True

    def _fold(self, into: int, state: int) -> None:
        """Adds a subtree's counts to the states it now shares."""
        pairs = [(into, state)]
        while pairs:
            into, state = pairs.pop()
            self.passed[into] += self.passed[state]
            self.ended[into] += self.ended[state]
            for symbol, count in self.steps[state].items():
                self.steps[into][symbol] = self.steps[into].get(symbol, 0) + count
                if symbol in self.next[into]:
                    pairs.append((self.next[into][symbol], self.next[state][symbol]))
                else:
                    self.next[into][symbol] = self.next[state][symbol]

    def likelihood(self, text: str) -> float:
        """Mean log likelihood of a text's characters and of its end."""
        state, total = 0, 0.0
        for symbol in text.translate(AS_CLASSES):
            count = self.steps[state].get(symbol, 0)
            total += math.log(count / self.passed[state] if count else UNSEEN) - WIDTH.get(symbol, 0.0)
            state = self.next[state].get(symbol, 0)
        return (total + math.log(max(self.ended[state] / self.passed[state], UNSEEN))) / (len(text) + 1)


class SecretFinder:
    """The patterns together with the inferred formats."""

    def __init__(self, examples: dict[str, list[str]], ordinary: list[str]):
        self.ordinary = Automaton(ordinary) if ordinary else None
        self.formats = []
        for kind in KINDS:
            if self.ordinary and examples.get(kind):
                automaton = Automaton(examples[kind])
                least = float(np.quantile([automaton.likelihood(e) for e in examples[kind]], 0.02))
                self.formats.append((kind, automaton, least))
        self.known: dict[str, str] = {}

    def kind(self, token: str) -> str:
        """The credential format a token fits, or an empty string."""
        if token not in self.known:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            scores = [(a.likelihood(token), kind) for kind, a, least in self.formats if a.likelihood(token) >= least]
            best, kind = max(scores, default=(0.0, ""))
            self.known[token] = kind if scores and best > self.ordinary.likelihood(token) + MARGIN else ""
        return self.known[token]

    def spans(self, text: str) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, str]]]:
        """The patterns' spans, and all spans: inferred ones are added where no pattern matched."""
        base = base_spans(text)
        if not any(map(self.kind, set(CANDIDATE.findall(text)))):
            return base, base
        more = [(m.start(), m.end(), self.kind(m[0])) for m in CANDIDATE.finditer(text) if self.kind(m[0])]
        meets = overlaps(base)
        more = [s for s in more if not meets(s[0], s[1])]
        return base, sorted(base + more, key=lambda s: (s[0], KINDS.index(s[2])))


def train_finder(docs: DataFrame, max_examples: int = MAX_EXAMPLES) -> SecretFinder:
    """Formats inferred from at most ``max_examples`` distinct credentials of each kind.

    The patterns run over every document first. The sample is the examples with the
    smallest hashes, so a kind that a single document holds is learnt as well.
    """

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        few: dict[str, dict[str, int]] = {kind: {} for kind in ("", *KINDS)}
        limit = dict.fromkeys(few, 1 << 63)
        for batch in batches:
            for text in batch["text"]:
                for kind, example in set(labelled_examples(text)):
                    number = xxhash.xxh64_intdigest(example) >> 1
                    if number < limit[kind]:
                        few[kind][example] = number
                        if len(few[kind]) > 2 * max_examples:  # cut back now and then, not at every example
                            few[kind] = dict(sorted(few[kind].items(), key=lambda e: (e[1], e[0]))[:max_examples])
                            limit[kind] = max(few[kind].values()) + 1
        yield pd.DataFrame([(k, n, e) for k, found in few.items() for e, n in found.items()], columns=["kind", "number", "example"])

    def smallest(example: Column) -> Column:
        return F.slice(F.sort_array(F.collect_set(example)), 1, max_examples).alias("few")

    merged = (
        docs.select(whole_text(docs["text"]).alias("text"))
        .mapInPandas(examples, "kind string, number long, example string")
        .groupBy("kind", (F.spark_partition_id() % MERGING_GROUPS).alias("group"))
        .agg(smallest(F.struct("number", "example")))
        .select("kind", F.explode("few").alias("one"))
        .groupBy("kind")
        .agg(smallest(F.col("one")))
    )
    found = {r.kind: [e.example for e in r.few] for r in merged.collect()}  # four rows of a bounded size
    return SecretFinder({k: found.get(k, []) for k in KINDS}, found.get("", []))


def secret_spans(spark: SparkSession, finder: SecretFinder, text: Column) -> Column:
    """A struct of the secrets in a text; a null text counts as empty and has none.

    Spans read ``kind:start:end`` in code points, the end exclusive, in order of
    start and joined by commas.
    """
    shared = spark.sparkContext.broadcast(finder)

    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        finder = shared.value
        for texts in batches:
            rows = []
            for text in texts:
                base, spans = finder.spans(text)
                joined, every = (",".join(f"{k}:{a}:{b}" for a, b, k in s) for s in (base, spans))
                kinds = [k for _, _, k in base]
                rows.append((*map(kinds.count, KINDS), hashlib.sha256(joined.encode()).hexdigest(), every))
            yield pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return find(whole_text(text))


def secrets_report(spark: SparkSession, tables: str) -> DataFrame:
    """The secrets of every document: counts and a digest of the patterns' finds, and all spans."""
    docs = read_table(spark, tables, "documents")
    return docs.select("doc_id", secret_spans(spark, train_finder(docs), F.col("text")).alias("s")).select("doc_id", "s.*")
