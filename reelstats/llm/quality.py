"""Document quality from heuristics that vote, without any labelled documents.

Several labellers each call a text good, bad, or abstain.  Expectation-maximisation over the
votes of all documents estimates how often each of them is right, and so how likely a document
is good.  These posteriors train a hashed linear scorer, which then judges every document."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.bpe import text_slices

#: A labeller calls a text good below the first value of its signal, and bad above the second.
LABELLERS = {
    "symbols": (0.01, 0.05),  # characters that prose doesn't use, such as # or |
    "punctuation": (0.10, 0.18),  # any characters but letters and digits
    "shouting": (0.20, 0.40),  # capital letters among letters
    "stutter": (0.10, 0.25),  # words that repeat the one before
    "marks": (0.05, 0.10),  # words that are a single sign
    "sameness": (0.60, 0.80),  # words that occurred before in their block of BLOCK_WORDS words
}
BLOCK_WORDS = 1_000
#: Documents that train the scorer, about, and at most; all documents take part in the votes.
TRAINING_DOCUMENTS, MOST_TRAINING_DOCUMENTS = 3_000, 6_000
BUCKETS, STEPS, THRESHOLD = 4_096, 200, 0.5

ASCII = [chr(i) for i in range(128)]
VISIBLE = np.array([i > 32 for i in range(256)])
MARKS = np.array([x > " " and not x.isalnum() and x != "\x7f" for x in ASCII] + [False] * 128)
SYMBOLS = MARKS & ~np.isin(np.arange(256), [ord(x) for x in ".,;:'\"!?()-/"])
CAPITALS, SMALL = (np.array([x.isalpha() and test(x) for x in ASCII] + [False] * 128) for test in (str.isupper, str.islower))
SINGLE_MARKS = {x for x in ASCII if MARKS[ord(x)]}


def signals(text: str, data: np.ndarray) -> np.ndarray:
    """The labellers' signals, from 0 to 1; nan where a labeller abstains."""
    counts, words = np.bincount(data, minlength=256), text.split()
    if not words:
        return np.full(len(LABELLERS), np.nan)
    visible, letters = max(1, counts[VISIBLE].sum()), counts[CAPITALS].sum() + counts[SMALL].sum()
    return np.array([
        counts[SYMBOLS].sum() / visible, counts[MARKS].sum() / visible, counts[CAPITALS].sum() / letters if letters else np.nan,
        sum(map(eq, words, words[1:])) / len(words), sum(map(SINGLE_MARKS.__contains__, words)) / len(words),
        1 - sum(len(set(words[at : at + BLOCK_WORDS])) for at in range(0, len(words), BLOCK_WORDS)) / len(words)])


def votes(values: np.ndarray) -> str:
    """A letter per labeller: g for good, b for bad, - for neither."""
    return "".join("g" if x < low else "b" if x > high else "-" for x, (low, high) in zip(values, LABELLERS.values(), strict=True))


def hashed_features(data: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the text's byte triples, and of the tenths that its signals fall into."""
    wide = data.astype(np.uint32)
    triples = (wide[:-2] * 0x9E3779B1 + wide[1:-1] * 0x85EBCA6B + wide[2:] * 0xC2B2AE35) >> 20 if len(data) > 2 else np.zeros(0, np.uint32)
    tenths = np.where(np.isnan(values), 11, np.nan_to_num(values) * 10).astype(np.uint32) + 16 * np.arange(len(values), dtype=np.uint32)
    return triples, (tenths * np.uint32(0x9E3779B1)) >> 20


def estimate(patterns: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """Probability that a document is good, for every pattern of votes and how often it occurs.

    Starts from trust in every "bad", then takes turns at each labeller's habits with good and
    bad documents and at the documents, until neither changes."""
    if not patterns:
        return {}
    names = list(patterns)
    weight = np.array([patterns[x] for x in names], float)
    cast = np.array([[[v == x for x in "gb-"] for v in name] for name in names], float)  # pattern, labeller, vote
    good = np.array([0.1 if "b" in x else 0.9 for x in names])
    for _ in range(rounds):
        sides = []
        for share in (good * weight, (1 - good) * weight):
            habits = np.einsum("p,plv->lv", share, cast) + 0.5
            habits /= habits.sum(1, keepdims=True)
            sides.append(np.log(share.sum() + 1) + np.einsum("plv,lv->p", cast, np.log(habits)))
        before, good = good, 1 / (1 + np.exp(np.clip(sides[1] - sides[0], -500, 500)))
        if np.abs(good - before).max(initial=0) < 1e-6:
            break
    return dict(zip(names, good.tolist(), strict=True))


@dataclass
class Scorer:
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """From 0 to 1; 0 for a null text or one without words."""
        data = np.frombuffer((text or "").encode(), np.uint8)
        values = signals(text or "", data)
        if np.isnan(values).all():
            return 0.0
        triples, tenths = hashed_features(data, values)
        total = self.bias + (self.weights[triples].mean() if len(triples) else 0.0) + self.weights[tenths].sum()
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def fit(rows: np.ndarray, good: np.ndarray) -> Scorer:
    """Logistic regression on soft labels by gradient descent with momentum."""
    weights, bias, speed, drift = np.zeros(rows.shape[1], np.float32), 0.0, 0.0, 0.0
    rate = 4 / max(1e-9, float((rows**2).sum(1).mean())) if len(rows) else 0.0
    for _ in range(STEPS if len(rows) else 0):
        error = 1 / (1 + np.exp(-np.clip(rows @ weights + bias, -60, 60))) - good
        speed = 0.9 * speed - rate * (error @ rows / len(rows) + 1e-5 * weights)
        drift = 0.9 * drift - error.mean()
        weights, bias = weights + speed, bias + drift
    return Scorer(weights.astype(np.float32), float(bias))


def train_scorer(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Scorer:
    """The scorer for these documents.  All of them vote; the driver gets the number of each
    pattern of votes, and the features of about ``TRAINING_DOCUMENTS`` documents and never more
    than ``MOST_TRAINING_DOCUMENTS``.  These are drawn by id and text together, so that missing
    and repeated ids don't matter; rows that repeat both count as one."""

    def voted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            found = [votes(signals(x, np.frombuffer(x.encode(), np.uint8))) for x in texts]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(found, pa.string())], ["draw", "votes"])

    def described(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches):
            found = []
            for text in texts:
                data = np.frombuffer(text.encode(), np.uint8)
                triples, tenths = hashed_features(data, values := signals(text, data))
                row = np.bincount(triples, minlength=BUCKETS) / max(1, len(triples)) + np.bincount(tenths, minlength=BUCKETS)
                found.append((votes(values), row.astype(np.float32).tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.binary())], ["votes", "features"])

    rows = docs.select(F.xxhash64(F.col(id_col), F.col(text_col)).alias("draw"), F.col(text_col).alias("text"))
    counts = rows.mapInArrow(voted, "draw long, votes string").groupBy("votes").agg(F.count("*").alias("rows"), F.approx_count_distinct("draw").alias("documents")).collect()
    patterns = {x["votes"]: x["rows"] for x in counts}
    share = min(1.0, TRAINING_DOCUMENTS / max(1, sum(x["documents"] for x in counts)))
    drawn = rows.filter(F.pmod("draw", F.lit(1 << 40)) < int(share * (1 << 40))).dropDuplicates(["draw"])
    # Sorting after the limit applies it on the executors, and the fit sees the same order each time.
    sample = drawn.mapInArrow(described, "votes string, features binary").limit(MOST_TRAINING_DOCUMENTS).orderBy("votes", "features").collect()
    good = estimate(patterns)
    features = np.frombuffer(b"".join(x["features"] for x in sample), np.float32).reshape(-1, BUCKETS)
    return fit(features, np.array([good[x["votes"]] for x in sample], np.float32))


def quality_score(scorer: Scorer, text: str | Column) -> Column:
    """How good each whole text is, from 0 to 1; null and wordless texts score 0."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(scorer.score, na_action=None).astype(float)

    return score(text)


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, quality, kept) for every document: its score, and whether it reaches ``THRESHOLD``.

    Null and wordless texts score 0 and aren't kept.  Repeated rows vote and are judged one by
    one, extra columns are ignored, and an empty table gives no rows."""
    scored = docs.select(F.col(id_col), quality_score(train_scorer(docs, id_col, text_col), F.col(text_col)).alias("quality"))
    return scored.withColumn("kept", F.col("quality") >= THRESHOLD)
