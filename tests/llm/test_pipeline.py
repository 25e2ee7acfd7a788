"""The corpus pipeline from raw documents to packed sequences."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

import corpus_pipeline
from matchday.llm import quality, simhash


def test_pipeline_packs_good_distinct_documents(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    placed = corpus_pipeline.run(spark, folder).select("doc_id", "sequence_id", "offset", "length").collect()
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    packed = {r.doc_id for r in placed}
    good = {r.doc_id for r in quality.good_documents(docs).select("doc_id").collect()}
    assert packed <= good and len(packed) > len(good) / 2

    by_sequence = itertools.groupby(sorted((r.sequence_id, r.offset, r.length) for r in placed), lambda r: r[0])
    for _, pieces in by_sequence:
        end = 0
        for _, offset, length in pieces:
            assert offset == end
            end += length
        assert end <= 2048

    texts = docs.where(F.col("doc_id").isin(sorted(packed))).select("text").collect()
    prints = [simhash.fingerprint(r.text, 3) for r in texts]
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() > 2 for a, b in itertools.combinations(prints, 2))

    toxic = {r.doc_id for r in spark.read.parquet(f"{folder}/labels.parquet").where("toxic = 1").select("doc_id").collect()}
    assert len(toxic & packed) < len(toxic & good) / 2
