"""All stages of the corpus pipeline over the documents of the smaller test tables."""

import os
from collections import Counter

import corpus_pipeline
from tidemark.llm import pieces
from tidemark.llm.corpus import shared_folder
from tidemark.llm.toxicity import toxicity_report


def test_documents_become_token_ids(spark):
    tables = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    before = set(os.listdir(shared_folder(spark).removeprefix("file:")))
    result = corpus_pipeline.run(spark, tables)
    assert result.columns == ["doc_id", "ids", "starts", "ends", "decoded"]
    rows = result.collect()
    documents = {r.doc_id for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id").collect()}
    toxic = {r.doc_id for r in toxicity_report(spark, tables).where("predicted = 1").collect()}
    kept = {r.doc_id for r in rows}
    assert kept <= documents - toxic and len(kept) > len(documents) / 3
    assert max(Counter(r.doc_id for r in rows).values()) <= 2

    codec = pieces.load_codec()
    for row in rows:
        assert row.starts[1:] == row.ends[:-1] and len(row.starts) == len(row.ids)
        assert codec.plain.encode(row.decoded, add_bos=True, add_eos=True) == row.ids

    made = [f for f in os.listdir(shared_folder(spark).removeprefix("file:")) if f.startswith("corpus-") and f not in before]
    folder = f"{shared_folder(spark).removeprefix('file:')}/{made[0]}"
    assert len(made) == 1 and [f for f in os.listdir(folder) if not f.startswith(".")] == ["3.parquet"]
