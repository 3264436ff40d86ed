"""Drawing the documents that look most like a target text collection.

Documents and targets are compared by hashed runs of words.  A bucket that is more frequent in the
targets than in the corpus raises a document's weight, and a random term that depends only on the
document turns the highest scores into a draw without replacement."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.session import stored

#: A word in UTF-8, once A-Z are lower case: digits, letters and everything beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
IN_WORD = np.array([bool(WORD.match(bytes([x]))) for x in range(256)])
#: Stands between the texts of a batch and in no word.
SENTINEL = b"\0"
#: Bytes of text that are joined at once, which bounds a worker's memory; one text is never cut.
BYTES_AT_ONCE = 4_000_000


class WordHashes(dict):
    """CRC-32 of words, remembered for a bounded number of short ones."""

    MOST, LONGEST = 500_000, 48

    def __missing__(self, word: bytes) -> int:
        found = crc32(word)
        if len(word) <= self.LONGEST:
            if len(self) >= self.MOST:
                self.clear()
            self[word] = found
        return found


def hashed_runs(texts: list[bytes], longest: int, buckets: int, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of 1 to ``longest`` words of a batch as (text, bucket), and each text's words.

    The texts are joined and searched once; a word's place tells its text.  A run's hash goes on
    from that of the run without its last word, and runs that reach into the next text are masked."""
    joined = SENTINEL.join(texts).lower()
    begins = np.cumsum([0, *(len(x) + 1 for x in texts[:-1])])
    words = WORD.findall(joined)
    inside = IN_WORD[np.frombuffer(SENTINEL + joined, np.uint8)]
    text = np.searchsorted(begins, np.flatnonzero(inside[1:] & ~inside[:-1]), side="right") - 1
    run = list(map(hashes.__getitem__, words))
    owners, codes = [text], [np.array(run, np.int64)]
    for more in range(1, longest):
        run = [crc32(word, crc32(b" ", before)) for before, word in zip(run, words[more:], strict=False)]
        whole = text[more:] == text[: max(0, len(text) - more)]
        owners.append(text[more:][whole])
        codes.append(np.array(run, np.int64)[whole])
    return np.concatenate(owners), np.concatenate(codes) % buckets, np.bincount(text, minlength=len(texts))


def byte_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """A few rows at a time, with the bytes of their last column; null becomes empty."""
    for batch in batches:
        texts = batch.column(batch.num_columns - 1)
        step = max(1, int(batch.num_rows * BYTES_AT_ONCE / max(texts.nbytes, 1)))
        for at in range(0, batch.num_rows, step):
            yield batch.slice(at, step), [x or b"" for x in texts.slice(at, step).to_pylist()]


def bucket_counts(texts: DataFrame, longest: int, buckets: int, text_col: str = "text") -> np.ndarray:
    """How many runs of words fall into each bucket, over all texts."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, hashes = np.zeros(buckets, np.int64), WordHashes()
        for _, part in byte_slices(batches):
            total += np.bincount(hashed_runs(part, longest, buckets, hashes)[1], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": held, "runs": total[held]})

    rows = texts.select(F.col(text_col).cast("binary").alias("text")).mapInArrow(counted, "bucket long, runs long")
    total = np.zeros(buckets, np.int64)
    for row in rows.groupBy("bucket").agg(F.sum("runs").alias("runs")).collect():
        total[row.bucket] = row.runs
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more frequent a bucket is in the target, with
    one run added to every bucket of both; rounded down."""
    ratio = (target + 1.0) * (corpus.sum() + len(corpus)) / ((corpus + 1.0) * (target.sum() + len(target)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, longest: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_features, weight) of every row; the weight sums the gains of its runs."""

    def weighed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for rows, part in byte_slices(batches):
            owner, bucket, words = hashed_runs(part, longest, len(gains), hashes)
            weight = np.zeros(len(part), np.int64)
            np.add.at(weight, owner, gains[bucket])
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(words), pa.array(np.bincount(owner, minlength=len(part))), pa.array(weight)],
                ["id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(weighed, "id long, n_words long, n_features long, weight long")


def random_term(id_col: str, seed: str) -> Column:
    """A thousand times a Gumbel draw, rounded down, that depends on the seed and the id only."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / F.lit(float(2**32))
    return F.floor(-1000 * F.log(-F.log(share))).cast("long")


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with ``place``, counted from 1 in the given order.

    Rows are dealt to ranges of that order, each range is numbered by itself, and the sizes of
    the ranges before are added, so no task holds all rows."""
    ranges = stored(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    before, begins = 0, []
    for row in ranges.groupBy("part").count().orderBy("part").collect():
        begins.append((row.part, before))
        before += row["count"]
    begins = rows.sparkSession.createDataFrame(begins, "part int, before long")
    own = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return ranges.withColumn("place", own).join(F.broadcast(begins), "part").withColumn("place", F.col("place") + F.col("before")).drop("part", "before")


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int, seed: str, longest: int = 2, buckets: int = 10_000, least_words: int = 20,
                     id_col: str = "doc_id", text_col: str = "text", target_col: str = "text") -> DataFrame:
    """(id, n_features, weight, score, rank) of every row of ``docs``.  Of the rows with at least
    ``least_words`` words, ``percent`` in a hundred (rounded down) with the highest scores are
    drawn and ranked from 1; ties go to the smaller id, and the rank of all others is null.

    Whole texts count.  Null and empty texts have no words and weight 0.  Repeated rows count
    and compete one by one, rows without an id share one random term, other columns are
    ignored, and an empty target makes all buckets that the corpus uses less likely."""
    gains = bucket_gains(bucket_counts(docs, longest, buckets, text_col), bucket_counts(target, longest, buckets, target_col))
    weights = weigh_documents(docs, gains, longest, id_col, text_col)
    # rows that can't be drawn follow all others, so one numbering serves both
    scored = weights.select("id", "n_features", "weight", (F.col("weight") + random_term("id", seed)).alias("score"), (F.col("n_words") >= least_words).alias("able"))
    places = numbered(scored, F.desc("able"), F.desc("score"), F.asc("id"))
    drawn = places.filter("able").count() * percent // 100
    rank = F.when(F.col("place") <= drawn, F.col("place")).alias("rank")
    return places.select(F.col("id").alias(id_col), "n_features", "weight", "score", rank)
