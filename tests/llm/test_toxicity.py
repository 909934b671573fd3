"""Toxic sentences on small texts made up here, and held-out accuracy on labelled documents."""

import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tidemark.llm import toxicity

DICE = random.Random(4)
WORDS = ["".join(DICE.choices("abcdefgh", k=5)) for _ in range(300)]


def sentence(*inside):
    at = DICE.randrange(8)
    words = DICE.choices(WORDS, k=8)
    return " ".join([*words[:at], *inside, *words[at:]]).capitalize() + "."


def tables(spark, texts, labels):
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, label int")
    return docs, spark.createDataFrame([(i, y) for i, y in enumerate(labels)], "doc_id long, toxic int")


def lines(text):
    found = toxicity.sentences([text])
    return [s.strip() for s in found.strings(np.arange(len(found.starts)))]


def test_texts_fall_into_sentences():
    assert lines("One two. Three!  FOUR-4 f.i.v.e?\nsix\n\n . seven") == ["one two", "three", "four five", "six", "seven"]
    assert lines("so s t u p here") == ["so stup here"]  # letters written apart
    assert lines("") == lines(" .\n!! 42") == []
    long = " ".join(DICE.choices(WORDS, k=500))
    assert " ".join(lines(long)) == long and max(map(len, lines(long))) < toxicity.SENTENCE_CHARACTERS + 10


def test_kernel_matches_a_count_of_all_gapped_subsequences():
    text, other = "a stupid thing", "stuupid think"

    def weights(line):
        line += " "
        found = Counter()
        for places in combinations(range(len(line)), toxicity.CHARACTERS):
            skipped = places[-1] - places[0] + 1 - toxicity.CHARACTERS
            if skipped <= toxicity.MOST_SKIPPED:
                found["".join(line[p] for p in places)] += toxicity.DECAY**skipped
        return found

    space = np.zeros(toxicity.BUCKETS)
    for bucket, inside, weight in toxicity.subsequences(toxicity.sentences([other])):
        np.add.at(space, bucket[inside], weight)
    mine, theirs = weights(text), weights(other)
    expected = sum(mine[u] * theirs[u] for u in mine)
    assert toxicity.weigh(toxicity.sentences([text]), space) == pytest.approx([expected], rel=1e-5)


def test_insults_are_learnt_with_their_spellings(spark):
    # The insult is made up for the test.
    labels = [int(i % 4 == 0) for i in range(300)]
    texts = ["\n".join([sentence(), sentence(*["wortling"] * y), sentence()]) for y in labels]
    model = toxicity.train_toxicity(*tables(spark, texts, labels))
    toxic = [sentence("wortling"), sentence("wor-tling"), sentence("wortlinng"), sentence("w o r t l i n g"), sentence() * 9000 + " " + sentence("wortling")]
    assert model.chances(pd.Series(toxic)).min() >= toxicity.THRESHOLD
    assert model.chances(pd.Series([sentence() for _ in range(50)] + ["", " ", "7"])).max() < toxicity.THRESHOLD


def test_the_order_of_words_counts(spark):
    labels = [int(i % 2 == 0) for i in range(300)]
    texts = [sentence(*("gonu", "homi", "zat") if y else ("zat", "homi", "gonu")) for y in labels]
    model = toxicity.train_toxicity(*tables(spark, texts, labels))
    toxic, clean = ([sentence(*words) for _ in range(30)] for words in (("gonu", "homi", "zat"), ("zat", "homi", "gonu")))
    assert model.chances(pd.Series(toxic)).min() >= toxicity.THRESHOLD > model.chances(pd.Series(clean)).max()


@pytest.mark.parametrize("texts, labels, kept", [
    ([], [], []),
    ([None, "", "x"], [0, None, 0], [0, 1, 2]),
    ([None, "a b", "a b"], [], [0, 1, 2]),
    (["bad words here"] * 40, [1] * 40, []),
])
def test_documents_without_both_kinds_of_labels(spark, texts, labels, kept):
    docs, marks = tables(spark, texts, labels)
    left = toxicity.drop_toxic(docs, marks)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == kept


def test_documents_training_never_saw(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic IS NOT NULL")
    rows = toxicity.toxicity_report(spark, folder).where("held_out").join(labels, "doc_id").select("toxic", "predicted").toPandas()
    hits = ((rows.toxic > 0) & (rows.predicted > 0)).sum()
    assert hits / (rows.toxic > 0).sum() > 0.8 and hits / (rows.predicted > 0).sum() > 0.88
