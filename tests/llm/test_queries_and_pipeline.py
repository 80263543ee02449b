"""The corpus queries and the pipeline on whole tables: names, coverage, and what each step keeps."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from courtlake.llm import queries

COLUMNS = {
    "mixed_sources": ["doc_id", "size", "source_size", "target", "taken"],
    "encoded_documents": ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
    "near_duplicate_groups": ["doc_id", "fingerprint", "component_id"],
    "document_shards": ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"],
    "equal_texts": ["doc_id", "keep_id", "group_size", "kept", "text_sha256"],
    "unrepeated_text": ["doc_id", "n_words", "n_removed", "kept_sha256"],
    "quality_scores": ["doc_id", "held_out", "score", "predicted"],
    "document_languages": ["doc_id", "held_out", "lang_pred", "score"],
    "toxicity_scores": ["doc_id", "held_out", "score", "predicted"],
    "contaminated_documents": ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"],
}


@pytest.mark.parametrize("name", COLUMNS)
def test_every_document_has_one_row(spark, odd, name):
    found = getattr(queries, name)(spark, odd)
    assert set(COLUMNS[name]) <= set(found.columns)
    ids = [row.doc_id for row in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id").collect()]
    rows = found.collect()
    assert sorted(row.doc_id for row in rows) == sorted(ids)
    if "fingerprint" in found.columns:
        assert all(len(row.fingerprint) == 16 and int(row.fingerprint, 16) >= 0 for row in rows)
    if "held_out" in found.columns:
        assert 0 < sum(row.held_out for row in rows) < len(rows) and all(0 <= row.score <= 1 for row in rows)


def test_five_best_partners(spark, odd):
    found = queries.nearest_vectors(spark, odd)
    assert found.columns == ["query_id", "rank", "vec_id", "score"] and found.where("query_id % 50 != 0 or rank > 5").count() == 0


def test_stages(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumn("score", F.lit(99))
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, odd)
        assert after.columns == docs.columns, name
        assert after.where("score != 99").count() == 0 and after.join(docs, "doc_id", "left_anti").count() == 0, name
        assert stage(spark, docs.where("false"), odd).count() == 0, name
        count = after.count()
        assert 0 < count <= before * (2 if name == "source mix" else 1), name
        docs, before = after, count
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert encoded.where("round_trip").count() == before
