"""One job per operator over a folder of tables, with its production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import (
    bpe, exact_search, html_text, language, lexical_search, license_scan, packing, projected_search, quality, resampling, secret_scan, simhash,
)
from reelstats.session import read_table, work_area

#: The token that follows every document in a training sequence.
END_OF_DOCUMENT = 2


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 (approximately) nearest embeddings by inner product, for every 20th embedding."""
    rows = read_table(spark, tables_dir, "embeddings")
    return projected_search.nearest_by_product(rows, rows.filter(F.col("vec_id") % 20 == 0), 20)


def quantized_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact 5 best inner products of embeddings quantized to 1/256, for every 50th one."""
    rows = exact_search.quantized(read_table(spark, tables_dir, "embeddings"), 256)
    return exact_search.exact_top_k(rows, rows.filter(F.col("id") % 50 == 0), 5)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their token ids and the decoded texts."""
    tokens = bpe.encode_documents(read_table(spark, tables_dir, "documents"), decode=True)
    return tokens.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                         F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4,096 tokens."""
    return piece_digests(packing.pack_documents(read_table(spark, tables_dir, "documents"), END_OF_DOCUMENT))


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Pieces with a checksum in place of their token ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose 3-word SimHash fingerprints link at 2 or fewer differing bits."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents: how many of each kind, and where."""
    found = secret_scan.find_secrets(read_table(spark, tables_dir, "documents"), work_area(spark, "secret-ledger"))
    spans = secret_scan.spans_text(F.col("spans"))
    counts = [secret_scan.count_of(F.col("spans"), kind).alias(f"n_{kind}") for kind in secret_scan.RULES]
    return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, tables_dir, "pages")
    texts = html_text.extract_text(pages, keep=["url"])
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, and whether it is good enough to train on."""
    return quality.judge_documents(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a fifth of them is held out from training."""
    docs = read_table(spark, tables_dir, "documents")
    found = language.identify(docs, language.train_network(docs))
    return found.select("doc_id", language.held_out("doc_id").alias("held_out"), "lang_pred", "score")


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts by its single words, and the tenth of the
    documents that is drawn by it."""
    docs, benchmark = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    return resampling.draw_like_target(docs, benchmark, percent=10, seed="2024", longest=1)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark text best by their words."""
    return lexical_search.search_texts(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), 20)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that the documents state: the plain statements' places, first and last word and
    labels, all labels found, and the share of the best-matching notice that stands in the text."""
    found = license_scan.find_licenses(read_table(spark, tables_dir, "documents"))
    phrases = [x.phrase for x in license_scan.STATEMENTS]
    found = found.withColumn("stated", F.filter("places", lambda x: x["phrase"].isin(phrases)))

    def labels(places: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(places)["label"])), ",")

    return found.select(
        "doc_id", "n_words", F.size("stated").cast("long").alias("n_base"), F.array_min(F.col("stated")["start"]).cast("long").alias("first_word"),
        F.array_max(F.col("stated")["start"]).cast("long").alias("last_word"), labels("stated").alias("base_labels"), labels("places").alias("labels"),
        F.coalesce(F.array_max(F.col("places")["share"]), F.lit(0.0)).alias("score"))
