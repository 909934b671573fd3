"""Personal data by plain patterns, and terms that reveal it. All names, numbers and addresses are made up for the test."""

import random
import re

from tidemark.llm import disclosure

PLAIN = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def plain_spans(text):
    found = []
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            total = sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits)))
            ok = [True, kind == 1 and all(int(p) <= 255 for p in m[0].split(".")), 14 <= len(digits) <= 19 and total % 10 == 0, 10 <= len(digits) <= 15]
            if ok[kind]:
                found.append((*m.span(), kind))
    return sorted(found, key=lambda s: (s[0], s[2]))


def test_spans_match_the_plain_patterns():
    dice = random.Random(7)
    parts = ["a", "@", ".", "b.c", "_", "-", "+", "1", "44", "255", "256", "0", " ", "(", ")", "4111 1111 1111 1111", "+1 (988) 555-2485", "x@y.z", "é", "٣"]
    for _ in range(6000):
        text = "".join(dice.choices(parts, k=dice.randrange(14)))
        assert disclosure.base_spans(text) == plain_spans(text), text
    for unit in ("a", "1", "1.", "@", "+1", "a@b.", "1 "):
        disclosure.base_spans(unit * 200_000)  # very long texts take no longer than they are


def corpus(spark):
    dice = random.Random(3)
    words = ["".join(dice.choices("abcdefghijkl", k=5)) for _ in range(400)]
    some = lambda n: " ".join(dice.choices(words, k=n))
    rows = [(i, f"{some(30)} Marisol +1 (988) 555-2485 {some(30)}", "s") for i in range(6)]
    rows += [(10 + i, some(60), "s") for i in range(150)]
    copy = f"{some(20)} zebrano me@home.example.com {some(20)}"  # copies are no evidence
    rows += [(200 + i, copy, "s") for i in range(8)]
    rows += [(300, f"{words[0]} MARISOL {words[1]}", "s"), (301, None, "s"), (302, "", "s"), (300, f"{words[0]} MARISOL {words[1]}", "s")]
    return spark.createDataFrame(rows, "doc_id long, text string, term string"), words


def test_a_name_that_reveals_a_number_goes_everywhere(spark):
    docs, words = corpus(spark)
    assert [r.term for r in disclosure.revealing_terms(docs).collect()] == ["marisol"]
    found = {r.doc_id: r for r in disclosure.personal_data(docs, ["doc_id"]).collect()}
    assert found[300].spans == "term:6:13" and found[300].n_phone == 0 and found[301].spans == found[302].spans == ""
    assert re.fullmatch(r"term:\d+:\d+,phone:\d+:\d+", found[0].spans) and found[200].spans.startswith("email:")
    clean = disclosure.sanitise(docs)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert texts[300] in (f"{words[0]}  {words[1]}", f"{words[0]} [near phone] {words[1]}") and texts[301] is None and texts[302] == ""
    assert "[phone]" in texts[0] and "Marisol" not in texts[0] and "[email]" in texts[200]


def test_no_personal_data_in_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert disclosure.personal_data(docs, ["doc_id"]).collect() == [] and disclosure.sanitise(docs).collect() == []
