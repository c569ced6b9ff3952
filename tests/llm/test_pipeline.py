"""The corpus pipeline keeps its promises between stages on a whole small corpus."""

import corpus_pipeline
from nestwise.llm.common import read_table
from nestwise.session import materialize


def test_stages_pass_on_what_they_keep(spark, data_root):
    base = f"{data_root}/sf0.001"
    docs = read_table(spark, base, "documents")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, base), "test-stage")
        kept = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.columns == columns and kept <= ids and len(kept) > len(ids) / 2
        ids = kept
    packed = corpus_pipeline.pack(spark, docs, base).collect()
    assert {r.doc_id for r in packed} == ids
    places = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == places.get(r.sequence_id, 0)  # no gaps
        places[r.sequence_id] = r.offset + r.length
    assert max(places.values()) <= 4096
