"""Adding columns: what comes back, and in what portions."""

from __future__ import annotations

from riskbeam.llm.columns import with_columns


def test_text_is_read_but_not_handed_back(spark):
    docs = spark.createDataFrame([(1, "abc", True), (2, None, False)], "doc_id bigint, text string, kept boolean")

    def make():
        return lambda batch: [[len(x or "") for x in batch.column("text").to_pylist()]]

    out = with_columns(docs, "size bigint", make, keep_text=False)
    assert out.columns == ["doc_id", "kept", "size"]
    assert sorted(map(tuple, out.collect())) == [(1, True, 3), (2, False, 0)]
    assert with_columns(docs, "size bigint", make).columns == ["doc_id", "text", "kept", "size"]
