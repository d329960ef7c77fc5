import os
from collections import defaultdict

import pytest

import corpus_pipeline


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_stages_take_effect(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    counts = [docs.count()]
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, small)
        assert kept.columns == docs.columns
        counts.append(kept.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3] == counts[4] > 0
    packed = corpus_pipeline.run(spark, small).collect()
    assert {row.doc_id for row in packed} == {row.doc_id for row in kept.select("doc_id").collect()}
    # The sequences can be put together from the result alone, without gaps.
    sequences = defaultdict(list)
    for row in packed:
        assert len(row.ids) == row.length
        sequences[row.sequence_id].append((row.offset, row.length))
    for places in sequences.values():
        ends = [offset + length for offset, length in sorted(places)]
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 4096


def test_columns_of_any_name_survive(spark):
    """Made-up rows with columns named like the ones the stages need."""
    names = ["own_digest", "keep_id", "keep_digest", "own_text_key", "_keep_id", "text_key", "root", "Keep_Text_Key"]
    text = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(i, own, *names) for i, own in enumerate([text, text + " ", text + " eleven", "x"])],
                                 ["doc_id", "text", *names])
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies,
                  corpus_pipeline.redact_personal_data):
        docs = spark.createDataFrame(stage(spark, docs, "").collect(), docs.schema)
    assert sorted(row[2:] == tuple(names) for row in docs.collect()) == [True, True]
