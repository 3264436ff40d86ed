"""Ranked search of texts by the words they share with query items.

Documents are dealt to shards.  A shard keeps, for each word of the items, the documents that hold
it in order, each with its impact: what the word adds to the document's score.  A table of range
maxima over these lists tells the most that any interval of documents can score.  A search takes
the most promising intervals first, splits them at their document of greatest impact, and ends
when no interval left can change the best documents found."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm import vectors as V
from reelstats.llm.resampling import byte_slices
from reelstats.session import stored

#: A term in UTF-8, once A-Z are lower case.
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Bytes of items searched for in one pass over the documents, and (document, term) pairs in a shard.
ITEM_BYTES, SHARD_PAIRS = 8_000_000, 2_000_000
#: Intervals split at once, and the size from which on an interval's documents are scored singly.
AT_ONCE, SMALL = 256, 48
#: Share of a document's score, in percent, that depends on its length; and how fast repeats saturate.
LENGTH_SHARE, SATURATION = 25, 12


class Statistics(NamedTuple):
    """Documents with a term, terms of all documents, and the documents that hold each query term."""

    documents: int
    terms: int
    holding: np.ndarray


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """(id, length, terms, times): a document's number of terms, and those of the vocabulary in it
    with how often each occurs."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in byte_slices(batches):
            lengths, terms, times = [], [], []
            for text in texts:
                words = TERM.findall(text.lower())
                known = Counter(map(vocabulary.get, words))
                known.pop(None, None)
                lengths.append(len(words))
                terms.append(list(known))
                times.append(list(known.values()))
            columns = [rows.column(0), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "length", "terms", "times"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(counted, "id long, length long, terms array<int>, times array<long>")


def gather_statistics(counts: DataFrame, vocabulary: int) -> Statistics:
    total = counts.agg(F.count_if(F.col("length") > 0).alias("documents"), F.sum("length").alias("terms")).first()
    holding = np.zeros(vocabulary, np.int64)
    for row in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[row.term] = row["count"]
    return Statistics(total.documents, total.terms or 0, holding)


def impacts(term: np.ndarray, times: np.ndarray, length: np.ndarray, known: Statistics) -> np.ndarray:
    """What each (document, term) pair adds to a score, in whole numbers."""
    weight = np.floor(1000 * np.log((2 * known.documents + 2) / (2 * known.holding + 1))).astype(np.int64)
    spread = 100 - LENGTH_SHARE + (LENGTH_SHARE * length * known.documents) // known.terms
    return weight[term] * ((1_000_000_000 * times) // (1000 * times + SATURATION * spread))


class Shard:
    """The lists of one shard, one after another, and the range maxima over them.

    ``documents`` are places in the order of ids, so that of equal scores the earlier one wins."""

    def __init__(self, term: np.ndarray, document: np.ndarray, impact: np.ndarray, documents: int) -> None:
        self.documents = documents
        self.keys = term.astype(np.int64) * documents + document
        order = np.argsort(self.keys)
        self.keys, self.impact = self.keys[order], impact[order]
        # ranks instead of impacts: they name the pair too, and equal impacts are split at random
        self.by_rank = np.lexsort((np.random.default_rng(0).random(len(order)), self.impact))
        level = np.empty(len(order), np.int32)
        level[self.by_rank] = np.arange(len(order), dtype=np.int32)
        self.levels = [level]
        longest = int(np.bincount(term).max()) if len(term) else 0
        for j in range(longest.bit_length() - 1):
            self.levels.append(np.maximum(self.levels[-1][: -(2**j)], self.levels[-1][2**j :]))

    def best(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pair of greatest impact in each range, and that impact; 0 where a range is empty."""
        found = np.full(start.shape, -1, np.int32)
        width = end - start
        power = np.frexp(width)[1] - 1
        for j in np.unique(power[width > 0]):
            own = (power == j) & (width > 0)
            level = self.levels[j]
            found[own] = np.maximum(level[start[own]], level[end[own] - 2**j])
        pair = self.by_rank[found]
        return pair, np.where(found >= 0, self.impact[pair], 0)

    def search(self, terms: np.ndarray, repeats: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k documents with the highest score above 0, and their scores, best first.

        ``terms`` are a query's different terms, and ``repeats`` how often each counts."""
        base = terms.astype(np.int64) * self.documents
        low, high = np.zeros(1, np.int64), np.full(1, self.documents)
        start, end = np.searchsorted(self.keys, base)[None, :], np.searchsorted(self.keys, base + self.documents)[None, :]
        pair, most = self.best(start, end)
        bound = most @ repeats
        top_document, top_score = np.zeros(0, np.int64), np.zeros(0, np.int64)
        while bound.any():
            if len(bound) > AT_ONCE:
                first = np.argpartition(-bound, AT_ONCE)
                now, later = first[:AT_ONCE], first[AT_ONCE:]
            else:
                now, later = np.arange(len(bound)), np.zeros(0, np.int64)
            small = high[now] - low[now] <= SMALL
            scored = [self.score_all(start[now[small]], end[now[small]], repeats)]
            split = now[~small]
            # the document of the greatest single share in the bound
            column = np.argmax(most[split] * repeats, axis=1)
            middle = self.keys[pair[split, column]] - base[column]
            cut = np.searchsorted(self.keys, base + middle[:, None])
            held = (cut < end[split]) & (self.keys[np.minimum(cut, len(self.keys) - 1)] == base + middle[:, None])
            scored.append((middle, np.where(held, self.impact[np.minimum(cut, len(self.keys) - 1)], 0) @ repeats))
            top_document, top_score = self.keep(k, (top_document, top_score), *scored)
            new_start, new_end = np.concatenate([start[split], cut + held]), np.concatenate([cut, end[split]])
            new_pair, new_most = self.best(new_start, new_end)
            low, high = np.concatenate([low[later], low[split], middle + 1]), np.concatenate([high[later], middle, high[split]])
            start, end = np.concatenate([start[later], new_start]), np.concatenate([end[later], new_end])
            pair, most = np.concatenate([pair[later], new_pair]), np.concatenate([most[later], new_most])
            bound = np.concatenate([bound[later], new_most @ repeats])
            open_ = bound > 0
            if len(top_score) == k:
                open_ &= (bound > top_score[-1]) | (bound == top_score[-1]) & (low < top_document[-1])
            low, high, start, end, pair, most, bound = (x[open_] for x in (low, high, start, end, pair, most, bound))
        return top_document, top_score

    def score_all(self, start: np.ndarray, end: np.ndarray, repeats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every document with a query term in the given intervals, and its score."""
        width = (end - start).ravel()
        at = np.repeat(start.ravel() - np.cumsum(width) + width, width) + np.arange(width.sum())
        times = np.repeat(np.broadcast_to(repeats, start.shape).ravel(), width)
        document, own = np.unique(self.keys[at] % self.documents, return_inverse=True)
        score = np.zeros(len(document), np.int64)
        np.add.at(score, own, self.impact[at] * times)
        return document, score

    @staticmethod
    def keep(k: int, *found: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        document, score = (np.concatenate(x) for x in zip(*found, strict=True))
        document, score = document[score > 0], score[score > 0]
        order = np.lexsort((document, -score))[:k]
        return document[order], score[order]


def read_items(items: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[int, Counter]]]:
    """The items in blocks of about ``ITEM_BYTES``, each with how often it holds each term."""
    rows = items.select(F.col(item_col).cast("long").alias("item"), F.col(text_col).alias("text")).filter("item is not null and text is not null")
    blocks = math.ceil((rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / ITEM_BYTES)
    for block in range(blocks):
        texts = rows.filter(V.part_of("item", blocks) == block).groupBy("item").agg(F.min("text").alias("text")).orderBy("item")
        yield [(row.item, Counter(TERM.findall(row.text.encode().lower()))) for row in texts.collect()]


def search_block(docs: DataFrame, items: Sequence[tuple[int, Counter]], k: int, id_col: str, text_col: str) -> DataFrame:
    """``search_texts`` for items that one task can hold."""
    spark = docs.sparkSession
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*(terms for _, terms in items))))}
    queries = [(item, np.array([vocabulary[x] for x in terms], np.int64), np.array(list(terms.values()), np.int64)) for item, terms in items if terms]
    counts = stored(count_terms(docs, vocabulary, id_col, text_col))
    known = gather_statistics(counts, len(vocabulary))
    shards = max(1, math.ceil(int(known.holding.sum()) / SHARD_PAIRS))

    def search(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks().sort_by("id")
        terms, times = (rows.column(x).combine_chunks() for x in ("terms", "times"))
        sizes = np.diff(terms.offsets.to_numpy())
        place, term = np.repeat(np.arange(len(sizes)), sizes), terms.flatten().to_numpy()
        impact = impacts(term, times.flatten().to_numpy(), rows.column("length").to_numpy()[place], known)
        shard, ids = Shard(term, place, impact, len(sizes)), rows.column("id").to_numpy()
        found = [(item, *shard.search(own, repeats, k)) for item, own, repeats in queries]
        item = np.repeat(np.array([x[0] for x in found], np.int64), [len(x[1]) for x in found])
        columns = [item, np.full(len(item), key[0].as_py(), np.int32), ids[np.concatenate([x[1] for x in found])], np.concatenate([x[2] for x in found])]
        return pa.table(columns, names=["query_id", "shard", "vec_id", "score"])

    held = counts.filter(F.col("id").isNotNull() & (F.size("terms") > 0)).withColumn("shard", V.part_of("id", shards))
    lists = held.groupBy("shard").applyInArrow(search, V.LIST_SCHEMA.format(score="long"))
    return V.merge_lists(lists, shards, k)


def search_texts(docs: DataFrame, items: DataFrame, k: int, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                 item_text_col: str = "text") -> DataFrame:
    """Each item's k documents with the highest score above 0: item, rank from 1, document, score.

    Equal scores go to the smaller document id.  Whole texts count, and every repeat of a term in
    an item counts again.  Null and empty texts hold no terms; documents without an id count in
    the statistics but are not returned; repeated documents are ranked one by one; of a repeated
    item the smallest text is taken; items without an id, a text or a term give no rows, and
    other columns are ignored."""
    results = [search_block(docs, block, k, id_col, text_col) for block in read_items(items, item_col, item_text_col) if block]
    empty = docs.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    for found in results:
        empty = empty.unionByName(found)
    return empty.select(F.col("query_id").alias(item_col), "rank", F.col("vec_id").alias(id_col), "score")
