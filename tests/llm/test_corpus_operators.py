"""Corpus operators on small rows made up here, against brute force and exact round trips."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidemark.llm import credentials, katz, lines, mixing, neighbours, pieces, quality, simhash, sketches, toxicity


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string, copy string")


def test_pieces_match_the_library_and_cover_the_text():
    codec = pieces.load_codec()
    for text in ["", "  two  spaces ", "a▁b ▁", "naïve 汉字漢字\n🙂", "x" * 5000]:
        found = codec.encode(text)
        assert found.ids.tolist() == codec.plain.encode(text, add_bos=True, add_eos=True)
        assert codec.decode(found.ids) == codec.plain.decode(found.ids.tolist())
        assert found.starts[0] == 0 and found.ends[-1] == len(text.encode())
        assert (found.starts[1:] == found.ends[:-1]).all()


def test_longest_rule_wins_in_a_character_map():
    rules = pieces.CharacterMap({"a": "1", "ab": "2", "é": "e"})
    assert rules.apply("xabaé") == [("x", -1), ("2", 2), ("", -1), ("1", 1), ("", -1), ("e", 2), ("", -1)]


def test_edit_distance_limit_matches_the_full_table():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    dice = random.Random(3)
    for _ in range(3000):
        a = "".join(dice.choices("ab", k=dice.randrange(9)))
        b = "".join(dice.choices("ab", k=dice.randrange(9)))
        assert lines.edits_within(a, b, 2) == (distance(a, b) <= 2)


def test_repeated_and_nearly_repeated_lines_go(spark):
    line = "a line long enough to be compared with all the others"
    rows = [(1, line + "\nown", "s", "x"), (2, line.replace("long", "lnog"), "s", "x"), (3, f"{line}\nshort", None, "x"), (4, None, "s", None), (None, line, "s", "x")]
    kept = {r.doc_id: r.text for r in lines.drop_repeated_lines(documents(spark, rows)).collect()}
    assert kept == {1: line + "\nown", 2: "", 3: "short", 4: None, None: line}


def test_short_lines_that_repeat_go_and_blank_ones_stay(spark):
    rows = [(1, "Share\n\nfirst", "s", "x"), (2, "Share\n\nfirsts", "s", "x"), (3, "Terms and conditions apply", "s", "x"), (4, "Terms and condition apply.", "s", "x")]
    kept = {r.doc_id: r.text for r in lines.drop_repeated_lines(documents(spark, rows)).collect()}
    assert kept == {1: "Share\n\nfirst", 2: "\nfirsts", 3: "Terms and conditions apply", 4: ""}


def test_quality_reads_long_words_to_their_end(monkeypatch):
    dice = random.Random(9)

    def text(good):  # without spaces, and alike in the first 100 characters
        return "x" * 100 + "".join(dice.choices("abc" if good else "xyz", k=200))

    model = quality.QualityModel.train([(*quality.text_features(text(i % 2)), i % 2) for i in range(100)])
    fresh = [text(i % 2) for i in range(40)]
    assert [s > 0.5 for s in model.scores(fresh, {})] == [i % 2 == 1 for i in range(40)]
    parts = model.parts(["", "a", *fresh])
    monkeypatch.setattr(quality, "BULK", 7)
    assert model.parts(["", "a", *fresh]) == pytest.approx(parts)


def test_fingerprints_two_bits_apart_share_a_key():
    dice = np.random.default_rng(1)
    prints = dice.integers(0, 1 << 63, 300, dtype=np.uint64)
    for a in prints:
        one, two = (np.uint64(1) << np.uint64(b) for b in dice.choice(64, 2, replace=False))
        place, keys = simhash.fuzzy_keys(np.array([a, a ^ one ^ two]))
        assert set(keys[place == 0]) & set(keys[place == 1])


def test_copies_of_close_lines_do_not_all_meet_each_other(spark):
    copies = 40
    rows = [(n, f"a line that many documents hold, version {n}") for n in (1, 2)] * copies
    meetings = lines.lines_that_meet(spark.createDataFrame(rows, "h long, line string").repartition(copies))
    assert {tuple(r) for r in meetings.collect()} == {(1, 2)}
    assert meetings.count() <= 2 * 3 * copies


def test_words_near_fingerprints_are_never_broadcast(spark):
    """They outnumber the fingerprints many times over, which Spark does not foresee."""
    prints = spark.createDataFrame([(1 << a | 1 << b, 100 * a + b) for a in range(43, 64) for b in range(43, a) if a < 63], "print long, doc long")
    links = simhash.near_links(prints)
    assert links.collect()
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [word" in plan and "BroadcastHashJoin [word" not in plan


def test_near_duplicate_components_match_brute_force(spark):
    dice = random.Random(5)
    base = [" ".join(dice.choices("abcdefgh", k=120)) for _ in range(6)]
    texts = [t.replace("a b", "b a", n) for t in base for n in range(4)] + ["", None, "one", "one"]
    found = simhash.near_duplicates(documents(spark, [(i, t, "s", "x") for i, t in enumerate(texts)])).collect()
    prints = [simhash.simhash(t or "") for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        root = [min(root[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(root))


def test_mix_comes_near_its_targets(spark):
    dice = random.Random(2)
    rows = [(i, "w " * dice.randrange(1, 20), dice.choice(["a", "b", None]), "x") for i in range(600)] + [(None, None, "a", "x")]
    docs = documents(spark, rows)
    plan = mixing.mix_plan(docs).collect()
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    taken = {}
    for r in mixed.collect():
        taken[r.source] = taken.get(r.source, 0) + len((r.text or "").split())
    assert all(abs(taken[p.source] - p.target) <= 20 and p.target <= 2 * p.source_size for p in plan)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_no_document_comes_more_than_twice_and_any_column_passes(spark):
    rows = [(i, "" if i % 3 else "w " * 9, "abc"[i % 3], i, 1, None) for i in range(90)] + [(i, "" if i % 2 else "v v", "d", i, 1, None) for i in range(90, 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target long, passes int, s string")
    mixed = mixing.mix_sources(docs)
    times = Counter(r.doc_id for r in mixed.collect())
    assert mixed.columns == docs.columns and max(times.values()) == 2


def test_close_lines_match_brute_force_among_near_copies(spark):
    dice = random.Random(8)
    words = ["".join(dice.choices("abcdefghij", k=5)) for _ in range(50)]
    base = dice.choices(words, k=12)
    texts = set()
    while len(texts) < 120:  # copies with a changed word or up to three changed characters
        line = list(" ".join([*base[:7], dice.choice(words), *base[8:]]) if dice.random() < 0.5 else " ".join(base))
        for _ in range(dice.randrange(4)):
            line[dice.randrange(len(line))] = dice.choice("xyz")
        texts.add("".join(line))
    texts = sorted(texts, key=lambda t: dice.random())
    near = [any(lines.edits_within(t, u, 2) for u in texts[:i]) for i, t in enumerate(texts)]
    found = {r.doc_id for r in lines.repeated_lines(documents(spark, [(i, t, "s", "x") for i, t in enumerate(texts)])).collect()}
    assert found == {i for i, late in enumerate(near) if late} and 10 < len(found) < 110


def test_sketches_merge_and_estimate(spark):
    row = spark.sql("SELECT 'a b c d e f g' AS a, 'c d e f g h' AS b, 'a b c d e f g h' AS both, '' AS none")
    a, b, both, none = (sketches.sketch(row[c]) for c in ("a", "b", "both", "none"))
    found = row.select(sketches.merge(a, b) == both, sketches.resemblance(a, b), sketches.resemblance(none, none), sketches.distinct_shingles(a)).head()
    assert list(found) == [True, 0.25, 1.0, 3.0]


def test_neighbours_match_brute_force(spark):
    dice = np.random.default_rng(4)
    vectors = dice.standard_normal((300, 16)).round(1)
    vectors[7] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    table = neighbours.usable(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = neighbours.nearest(table.where("vec_id % 20 = 0"), table, 5).collect()
    hits = 0
    for q in range(0, 300, 20):
        scores = (vectors * vectors[q]).sum(axis=1)
        scores[q] = -np.inf
        hits += len({r.vec_id for r in found if r.query_id == q} & set(np.lexsort((np.arange(300), -scores))[:5].tolist()))
    assert len(found) == 75 and hits >= 0.9 * 75


def test_few_vectors_exceed_the_bound_of_their_estimate():
    dice = np.random.default_rng(8)
    vectors, queries = dice.standard_normal((4000, 64)), dice.standard_normal((50, 64))
    codes = neighbours.RotatedCodes(vectors)
    reach = neighbours.BOUND * codes.error * np.linalg.norm(queries, axis=1)[:, None]
    assert (queries @ vectors.T > codes.estimate(queries) + reach).mean() < 0.02


def test_backoff_uses_the_count_of_every_word(spark, monkeypatch):
    monkeypatch.setattr(katz, "PARTITION_CHARS", 40_000)  # several partitions
    dice = random.Random(6)
    vocabulary = [f"w{i}" for i in range(9000)]
    texts = [" ".join(vocabulary[int(9000 * dice.random() ** 2)] for _ in range(200)) for _ in range(150)]
    train = [i % 5 > 0 for i in range(150)]
    words, pairs = Counter(), Counter()
    for text, counts in zip(texts, train):
        tokens = [*text.split(), "</s>"]
        words.update(tokens if counts else ())
        pairs.update(zip(["<s>", *tokens], tokens) if counts else ())
    total = sum(words.values()) + 0.5 * (len(words) + 1)
    often = Counter(pairs.values())
    cuts = katz.discounts(np.array([often[r] for r in range(1, 7)], float))
    after = defaultdict(list)
    for (context, word), n in pairs.items():
        after[context].append((n, n * cuts[n - 1] if n <= 5 else n, (words[word] + 0.5) / total))

    def chance(context, word):
        tokens, kept, seen = (sum(x) for x in zip((0.5, 0, 0), *after[context]))
        n = pairs[context, word]
        return (n * cuts[n - 1] if n <= 5 else n) / tokens if n else (1 - kept / tokens) / (1 - seen) * (words[word] + 0.5) / total

    docs = spark.createDataFrame([(i, t, y) for i, (t, y) in enumerate(zip(texts, train))], "doc_id long, text string, train boolean")
    found = {r.doc_id: r.score for r in katz.score_texts(docs).collect()}
    for i in range(0, 150, 5):
        tokens = [*texts[i].split(), "</s>"]
        assert found[i] == pytest.approx(sum(np.log10(chance(*p)) for p in zip(["<s>", *tokens], tokens)))


def test_inferred_formats_find_unmarked_credentials():
    # All credentials here are random digits made up for the test.
    dice = random.Random(1)
    secrets = ["".join(dice.choices("0123456789abcdef", k=40)) for _ in range(200)]
    ordinary = ["".join(dice.choices("etaoinshrdlu", k=14)) for _ in range(300)]
    finder = credentials.SecretFinder({"hex": secrets}, ordinary)
    unmarked = secrets[0].upper()
    base, spans = finder.spans(f"{ordinary[0]} {unmarked} {secrets[1]}")
    assert base == [(56, 96, "hex")] and spans == [(15, 55, "hex"), (56, 96, "hex")]


def test_a_kind_of_credential_in_one_document_is_learnt(spark):
    # The access keys are random characters made up for the test.
    dice = random.Random(2)
    ordinary = [" ".join("".join(dice.choices("etaoinshrdlu", k=14)) for _ in range(20)) for _ in range(400)]
    keys = " ".join("AKIA" + "".join(dice.choices("ABCDEFGHIJ0123456789", k=16)) for _ in range(30))
    docs = documents(spark, [(i, t, "s", "x") for i, t in enumerate([*ordinary, keys, None, ""])]).repartition(7)
    finder = credentials.train_finder(docs, max_examples=50)
    assert [kind for kind, _, _ in finder.formats] == ["access"]
    assert credentials.train_finder(docs.limit(0)).formats == []


def test_long_credentials_are_learnt_in_parts_and_overlaps_match_brute_force():
    dice = random.Random(3)
    secret = "".join(dice.choices("0123456789abcdef", k=300))  # made up for the test
    parts = [e for kind, e in credentials.labelled_examples(f"x {secret} y") if kind == "hex"]
    assert "".join(parts) == secret and all(64 < len(p) <= 128 for p in parts)
    for _ in range(300):
        spans = sorted((a, a + dice.randrange(1, 9), "hex") for a in dice.choices(range(40), k=dice.randrange(5)))
        meets, start = credentials.overlaps(spans), dice.randrange(40)
        assert meets(start, start + 4) == any(start < b and a < start + 4 for a, b, _ in spans)


@pytest.mark.parametrize("report, label, least", [(quality.quality_report, "quality", 0.95), (toxicity.toxicity_report, "toxic", 0.93)])
def test_classifiers_mark_documents_they_never_saw(spark, report, label, least):
    tables = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(f"{label} IS NOT NULL")
    rows = report(spark, tables).where("held_out").join(labels, "doc_id").select("score", label, "predicted").collect()
    good, bad = ([r.score for r in rows if (r[label] > 0) == side] for side in (True, False))
    wins = np.searchsorted(np.sort(bad), good, "left") + np.searchsorted(np.sort(bad), good, "right")
    assert wins.mean() / 2 / len(bad) > least
    assert np.mean([r.predicted == r[label] for r in rows]) > 0.9


@pytest.mark.parametrize("text", ["", "password: token: abcdefghijklmnop", "secret=short"])
def test_short_assignments_are_dropped(text):
    assert credentials.base_spans(text) == []
