import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_columns_of_documents(spark, odd):
    docs = documents = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, odd), "stage")
        counts.append(docs.count())
        assert docs.columns == documents.columns or name == "tokens"
    assert counts[0] > counts[1] > counts[2] > counts[3] > 0 and counts[4] == counts[5] > 0


def test_stages_accept_an_empty_table(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet")).limit(0)
    assert all(stage(spark, docs, odd).count() == 0 for _, stage in corpus_pipeline.STAGES)


def test_dedup_keeps_one_row_where_a_table_is_loaded_twice(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    unnamed = docs.limit(1).selectExpr("cast(null as bigint) doc_id", "'a text without a number' text", *docs.columns[2:])
    docs = corpus_pipeline.stored(docs.unionByName(unnamed), "documents")
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies):
        once, twice = (stage(spark, rows, odd) for rows in (docs, docs.unionByName(docs)))
        assert sorted(map(repr, twice.collect())) == sorted(map(repr, once.collect()))


def test_stages_leave_other_columns_alone(spark, odd):
    names = ["text_sha256", "_doc_id", "copy_of_draw", "copies", "drawn_id", "document", "col", "figures", "key", "count"]
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    docs = docs.select("*", F.create_map(F.lit("id"), "doc_id").alias("labels"), *(F.concat(F.lit(name), "doc_id").alias(name) for name in names))
    docs = corpus_pipeline.stored(docs.unionByName(docs.limit(50)), "documents")
    for _, stage in corpus_pipeline.STAGES[:4]:
        rows = corpus_pipeline.stored(stage(spark, docs, odd), "stage")
        assert rows.columns == docs.columns
        kept = rows.select("doc_id", "labels", *names).collect()
        assert len(kept) > 100
        assert all(row["labels"] == {"id": row["doc_id"]} and list(row[2:]) == [f"{name}{row['doc_id']}" for name in names] for row in kept)
