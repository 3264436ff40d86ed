"""Language of whole texts by a small convolutional network over their bytes.

Filters of several widths slide over fixed-length windows; each filter's largest response in a
window goes to a softmax layer.  A filter over bytes is a table with a weight for each byte at
each of its places, so a response is a sum of looked-up weights."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.bpe import text_slices

WINDOW, WIDTHS, FILTERS = 256, (2, 3, 4), 8
#: Training texts of each language, about, and passes over them.
TEXTS_PER_LANGUAGE, PASSES, BATCH = 1_500, 12, 64
#: Languages that are learned, the most frequent ones, and training texts of all of them, about.
MOST_LANGUAGES, MOST_TEXTS = 200, 60_000
#: Windows that go through the network at once.
WINDOWS_AT_ONCE = 128
UNKNOWN = "und"


def windows_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of some texts, lower-cased and filled up with blanks, and how many each has."""
    data = [x.lower().encode() for x in texts]
    counts = np.array([max(1, -(-len(x) // WINDOW)) for x in data], np.int64)
    filled = b"".join(x.ljust(n * WINDOW) for x, n in zip(data, counts.tolist(), strict=True))
    return np.frombuffer(filled, np.uint8).reshape(-1, WINDOW), counts


@dataclass
class Network:
    languages: list[str]
    tables: list[np.ndarray]  # for each width: place, byte, filter
    dense: np.ndarray
    bias: np.ndarray

    def responses(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """For each width: window, place, filter."""
        for table in self.tables:
            places = WINDOW - len(table) + 1
            total = table[0].take(windows[:, :places], axis=0)
            for k in range(1, len(table)):
                total += table[k].take(windows[:, k : k + places], axis=0)
            yield total

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled, 0) @ self.dense + self.bias
        odds = np.exp(scores - scores.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Each text's most probable language, as a place in ``languages``, and its mean
        probability over all windows of the text."""
        windows, counts = windows_of(texts)
        found = np.vstack([
            self.probabilities(np.hstack([x.max(1) for x in self.responses(windows[at : at + WINDOWS_AT_ONCE])]))
            for at in range(0, len(windows), WINDOWS_AT_ONCE)])
        mean = np.add.reduceat(found, np.r_[0, counts.cumsum()[:-1]]) / counts[:, None]
        return mean.argmax(1), mean.max(1)


def train(texts: list[str], labels: list[str], seed: int = 5) -> Network:
    """Fit the network by gradient descent (Adam) on cross-entropy."""
    languages, wanted = np.unique(np.array(labels, str), return_inverse=True)
    random = np.random.default_rng(seed)
    tables = [random.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    net = Network(languages.tolist(), tables, random.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))
    if len(languages) < 2:
        return net
    windows = windows_of([x.encode()[:WINDOW].decode(errors="ignore") for x in texts])[0]
    weights = [*net.tables, net.dense, net.bias]
    means, squares = [np.zeros_like(x) for x in weights], [np.zeros_like(x) for x in weights]
    step = 0
    for _ in range(PASSES):
        order = random.permutation(len(windows))
        for at in range(0, len(order), BATCH):
            rows = windows[some := order[at : at + BATCH]]
            responses = list(net.responses(rows))
            places = [x.argmax(1) for x in responses]
            pooled = np.hstack([np.take_along_axis(x, p[:, None], 1)[:, 0] for x, p in zip(responses, places, strict=True)])
            error = net.probabilities(pooled)
            error[np.arange(len(rows)), wanted[some]] -= 1
            error /= len(rows)
            back = np.split((error @ net.dense.T) * (pooled > 0), len(WIDTHS), axis=1)
            slopes = []
            for table, place, slope in zip(net.tables, places, back, strict=True):  # only the largest response has a slope
                slopes.append(np.zeros_like(table))
                for k in range(len(table)):
                    np.add.at(slopes[-1][k], (np.take_along_axis(rows, place + k, 1), np.arange(FILTERS)), slope)
            slopes += [np.maximum(pooled, 0).T @ error, error.sum(0)]
            step += 1
            for weight, slope, mean, square in zip(weights, slopes, means, squares, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                weight -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return net


def held_out(id_col: str | Column) -> Column:
    """A fifth of all documents, by id, that never trains the network."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def train_network(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> Network:
    """Learn from documents with a language that aren't held out: a passage from anywhere in
    about ``TEXTS_PER_LANGUAGE`` texts of each language, every fourth one cut short so that
    short texts are known too.  Only these passages reach the driver, about ``MOST_TEXTS`` at
    most: a column with more than ``MOST_LANGUAGES`` values teaches the most frequent ones."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    usable = rows.filter(F.col("lang").isNotNull() & ~held_out("id") & has_letter(F.col("text")))
    counts = {x["lang"]: x["count"] for x in usable.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MOST_LANGUAGES).collect()}
    if not counts:
        return train([], [])
    wanted = min(TEXTS_PER_LANGUAGE, MOST_TEXTS / len(counts))
    share = F.create_map(*map(F.lit, chain(*((x, min(1.0, wanted / n)) for x, n in counts.items()))))
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 20))
    start = F.pmod(F.xxhash64("id", F.lit(1)), F.greatest(F.length("text") - WINDOW // 2, F.lit(1))) + 1
    length = F.when(draw % 4 == 0, 20 + draw % 100).otherwise(WINDOW)
    drawn = usable.filter(draw < share[F.col("lang")] * (1 << 20))
    sample = drawn.select("lang", F.substring("text", start.cast("int"), length.cast("int")).alias("text")).orderBy("lang", "text").collect()
    return train([x["text"] for x in sample], [x["lang"] for x in sample])


def certainty(network: Network, text: Column) -> Column:
    """The mean probability of each whole text's most probable language; 0 for null texts and
    those without a letter."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: float(network.predict([x])[1][0]) if network.languages and x and any(map(str.isalpha, x)) else 0.0).astype(float)

    return score(text)


def identify(docs: DataFrame, network: Network, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score) for every document, from its whole text alone.

    Null texts and those without a letter are ``und`` with score 0, as is every text if the
    network knows no language.  Repeated rows give repeated results, and extra columns are
    ignored."""

    def identified(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            known, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            if some := [i for i, x in enumerate(texts) if network.languages and any(map(str.isalpha, x))]:
                best, scores[some] = network.predict([texts[i] for i in some])
                for i, language in zip(some, best, strict=True):
                    known[i] = network.languages[language]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(known, pa.string()), pa.array(scores)], ["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(identified, "id long, lang_pred string, score double").withColumnRenamed("id", id_col)
