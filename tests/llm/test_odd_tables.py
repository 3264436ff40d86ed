"""Jobs over tables with foreign columns, NULLs, repeated texts, and no rows at all."""

import pytest
from pyspark.sql import functions as F

from reelstats.llm import jobs

FOREIGN = ["spans", "component_id", "fingerprint", "score", "rank", "id", "kind", "start", "bucket", "shard", "hash", "label"]
WORDS = "the quick brown fox jumps over the lazy dog and runs away from it "


@pytest.mark.parametrize("job", ["near_duplicate_documents", "document_secrets", "document_quality", "document_languages",
                                 "page_texts"])
def test_foreign_columns_change_nothing_and_no_rows_give_none(spark, scratch, job):
    texts = [WORDS * 3, WORDS * 3, None, "", "token = abcdefghijkl0123 " + WORDS]  # the token is made up
    docs = spark.createDataFrame([(i, x, "en", "web", len(x or "")) for i, x in enumerate(texts)],
                                 "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG")
    pages = docs.select(F.col("doc_id").alias("page_id"), F.lit("http://example.org/").alias("url"),
                        F.concat(F.lit("<p>"), "text").alias("html"))
    results = []
    for name, change in {"plain": lambda df: df, "foreign": lambda df: df.select("*", *[F.lit("x").alias(c) for c in FOREIGN]),
                         "empty": lambda df: df.limit(0)}.items():
        change(docs).coalesce(1).write.parquet(f"{scratch}/{name}/documents.parquet")
        change(pages).coalesce(1).write.parquet(f"{scratch}/{name}/pages.parquet")
        results.append(sorted(map(str, getattr(jobs, job)(spark, f"{scratch}/{name}").collect())))
    plain, foreign, empty = results
    assert len(plain) == len(texts) and foreign == plain and empty == []
