import os
import random
from threadlens.llm import langid
from threadlens.llm.common import likely_matches
from threadlens.llm.queries import document_quality, languages


def test_languages_of_held_out_documents(spark, sf01):
    truth = {row["doc_id"]: row["lang"] for row in spark.read.parquet(os.path.join(sf01, "documents.parquet")).collect()}
    rows = [row for row in languages(spark, sf01).collect() if row["held_out"]]
    assert len(rows) > 200 and sum(row["lang_pred"] == truth[row["doc_id"]] for row in rows) >= 0.98 * len(rows)


def test_language_of_odd_texts(spark):
    rows = [(i, text, lang) for i, (text, lang) in enumerate([("the house", "en"), ("das Haus", "de"), ("12 !", "en"), (None, None)])]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = {row["doc_id"]: (row["lang_pred"], row["score"]) for row in langid.identify_languages(table).collect()}
    assert found[2] == found[3] == ("und", 0.0) and 0 <= found[0][1] <= 1
    unlabelled = langid.identify_languages(table.withColumn("lang", table["lang"].substr(1, 0)).where("lang <> ''"))
    assert unlabelled.count() == 0


def _rates(rows, labels, name, flag):
    pairs = [(labels[row["doc_id"]], bool(row[flag])) for row in rows if row["held_out"] and row["doc_id"] in labels]
    assert len(pairs) > 400
    return [sum(said for true, said in pairs if true == kind) / sum(true == kind for true, _ in pairs) for kind in (0, 1)]


def test_likely_matches_keep_every_match(spark):
    keys = spark.range(0, 30_000, 3).selectExpr("cast(id as int) doc_id")
    found = {row["doc_id"] for row in likely_matches(spark.range(30_000).toDF("doc_id"), keys, "doc_id").collect()}
    assert found >= set(range(0, 30_000, 3)) and len(found) < 10_100
