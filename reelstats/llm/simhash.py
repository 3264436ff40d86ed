"""Near-duplicate documents by the Hamming distance of their SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.bpe import text_slices
from reelstats.llm.components import connected_components
from reelstats.session import checkpoint_root

SHINGLE_WORDS, DISTANCE, SEED = 3, 2, 42
#: Fingerprints of one shard tree.  Larger shards are cut into parts that meet pairwise.
TREE_ROWS = 50_000
#: Shingle hashes whose bits are summed at once.
HASHES_AT_ONCE = 1 << 18


def shingle_hashes(text: str, words: int) -> list[int]:
    """Hashes of all runs of ``words`` words, or of the whole sequence if it is shorter.  Only
    A-Z are lower-cased, and only ASCII white space separates words."""
    parts = text.encode().lower().split()
    joined = b" ".join(parts)
    if len(parts) <= words:
        return [xxhash.xxh64_intdigest(joined, SEED)] if parts else []
    ends = (np.fromiter(map(len, parts), np.int64, len(parts)) + 1).cumsum()
    starts = [0, *ends[:-words].tolist()]
    return [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, (ends[words - 1 :] - 1).tolist(), strict=True)]


def fingerprints_of(texts: list[str], words: int) -> np.ndarray:
    """A bit is set where more than half of a text's shingle hashes have it; no words give 0."""
    out = np.zeros(len(texts), np.uint64)
    for i, text in enumerate(texts):
        if found := shingle_hashes(text, words):
            hashes = np.array(found, "<u8")
            ones = sum(np.unpackbits(hashes[at : at + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
                       for at in range(0, len(hashes), HASHES_AT_ONCE))
            out[i] = np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0]
    return out


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint as a signed 64-bit number) of every document's whole text."""

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(fingerprints_of(texts, words).view(np.int64))], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(hashed, "id long, fingerprint long")


class BKTree:
    """Numbers under the Hamming distance.  A node's children are keyed by their distance to
    it, so a search within r of x follows only the edges from d - r to d + r, where d is the
    node's distance to x.  Searches for many numbers go down the tree together."""

    def __init__(self, values: np.ndarray) -> None:
        self.values = values
        self.children: list[dict[int, int]] = [{} for _ in values]
        cells = [np.arange(len(values))] if len(values) else []
        while cells:
            node, *_ = rows = cells.pop()
            if len(rows) == 1:
                continue
            distance = np.bitwise_count(values[rows[1:]] ^ values[node])
            order = distance.argsort(kind="stable")
            for cell in np.split(rows[1:][order], np.flatnonzero(np.diff(distance[order])) + 1):
                self.children[node][int(np.bitwise_count(values[cell[0]] ^ values[node]))] = int(cell[0])
                cells.append(cell)

    def within(self, wanted: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """(node, positions in ``wanted`` of the numbers at most ``radius`` from it)."""
        open_nodes = [(0, np.arange(len(wanted)))] if len(self.values) else []
        while open_nodes:
            node, rows = open_nodes.pop()
            distance = np.bitwise_count(wanted[rows] ^ self.values[node]).astype(int)
            if len(near := rows[distance <= radius]):
                yield node, near
            for edge, child in self.children[node].items():
                if len(below := rows[np.abs(distance - edge) <= radius]):
                    open_nodes.append((child, below))


def shard_links(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect the numbers of one shard as their distances do, at most one for each."""
    root = list(range(len(values)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for node, near in BKTree(values).within(values, radius):
        for other in near.tolist():
            a, b = top(node), top(other)
            root[max(a, b)] = min(a, b)
    return [(i, r) for i in range(len(values)) if (r := top(i)) != i]


def fingerprint_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) whose components are those of all pairs at most ``radius`` bits apart.

    The bits are cut into ``radius`` + 1 blocks.  Two numbers within the radius agree on one of
    them, so each shard holds the numbers that share a block's value and has a tree of its own,
    which only they search.  A shard beyond ``TREE_ROWS`` is cut into parts, and each pair of
    parts gets a tree: all links are found, and no task holds more than two parts."""
    blocks = radius + 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    values = F.array(*[F.struct(F.lit(i).alias("block"), F.shiftrightunsigned("fingerprint", a).bitwiseAND((1 << (b - a)) - 1).alias("bits"))
                       for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False))])
    members = distinct.select("fingerprint", F.inline(values))
    parts = members.groupBy("block", "bits").agg(F.ceil(F.count("*") / TREE_ROWS).cast("int").alias("parts"), F.count("*").alias("members"))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(F.least(part, other).alias("one"), F.greatest(part, other).alias("two")))
    shard = ["block", "bits", "one", "two"]
    tiles = members.join(parts.filter("members > 1"), ["block", "bits"]).select("fingerprint", "block", "bits", F.inline(pairs))

    def linked(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by shard; one that goes on in the next batch waits for it."""
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = (rows[shard] == rows[shard].iloc[-1]).all(axis=1).to_numpy()
            rest = rows[last]
            yield links_of(rows[~last])
        if rest is not None:
            yield links_of(rest)

    def links_of(rows: pd.DataFrame) -> pd.DataFrame:
        values, keys = rows["fingerprint"].to_numpy().view(np.uint64), rows[shard].to_numpy()
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)]) if len(rows) else []
        found = [(own[i], own[j]) for own in np.split(values, starts[1:]) for i, j in shard_links(own, radius)] if len(rows) else []
        return pd.DataFrame(np.array(found, np.uint64).view(np.int64).reshape(-1, 2), columns=["a", "b"])

    return tiles.repartition(*shard).sortWithinPartitions(*shard).mapInPandas(linked, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = DISTANCE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's ``fingerprint`` (16 hex digits) and ``component_id``: the smallest id
    that can be reached over documents whose fingerprints differ in at most ``distance`` bits.

    Null texts and texts without words have the fingerprint zero, which links like any other.
    Exact copies meet as one fingerprint, however many there are.  Repeated rows give repeated
    results, rows with a null id keep it and take no part in naming, and extra columns are
    ignored."""
    checkpoint_root(docs.sparkSession)
    marked = fingerprints(docs, words, id_col, text_col).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("least"))
    groups = connected_components(fingerprint_links(distinct.select("fingerprint"), distance))
    groups = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    groups = groups.withColumn("component", F.coalesce("component", "fingerprint"))
    names = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    named = groups.select("fingerprint", "component").join(names, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint", "left").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
