"""From raw documents to packed training sequences, a stage at a time.

Each stage gets what the one before it kept and returns the columns of ``documents``; the last
returns the pieces of the sequences.  Results are written between stages, so a failure repeats
one stage only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import jobs, language, packing, quality, secret_scan, simhash
from reelstats.session import read_table, work_area

#: A language counts as identified from this mean probability on.
LEAST_CERTAINTY = 0.4


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return docs.filter(quality.quality_score(quality.train_scorer(docs), F.col("text")) >= quality.THRESHOLD)


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language that can be told.  If no language could be learned, only
    null texts and those without a letter are dropped."""
    network = language.train_network(docs)
    if not network.languages:
        return docs.filter(language.has_letter(F.col("text")))
    return docs.filter(language.certainty(network, F.col("text")) >= LEAST_CERTAINTY)


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: one with the smallest id, or any if
    none has an id.

    Ids may be missing or repeat, so every row gets a key of its own.  The rows are stored with
    it, because a plan that runs again may number them differently."""
    keyed = docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("doc"))
    keyed.write.parquet(path := work_area(spark, "keyed-documents"))
    rows = spark.read.schema(keyed.schema).parquet(path)
    groups = simhash.near_duplicates(rows, id_col="key", text_col="doc.text").join(rows.select("key", "doc.doc_id"), "key")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))["key"].alias("key"))
    return rows.join(first, "key", "left_semi").select("doc.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask the secrets in all texts, whatever the other columns hold.  Each distinct text is
    scanned once, and what was found in it is masked in every row that holds it."""
    rows = docs.select(F.struct("*").alias("doc"), "text")
    found = secret_scan.find_secrets(rows, work_area(spark, "secret-ledger"), id_col="doc")
    clean = found.select("doc.*", "spans").withColumn("text", secret_scan.masked_text(F.col("text"), F.col("spans")))
    length = F.coalesce(F.length("text").cast("long"), "n_chars")
    return clean.withColumn("n_chars", length).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return jobs.piece_digests(packing.pack_documents(docs, jobs.END_OF_DOCUMENT))


STAGES = [
    ("quality classifier", keep_good),
    ("language ID", keep_identified),
    ("SimHash near-dedup", keep_first_copies),
    ("secret scans", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_area(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
