"""Packing of tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.bpe import LibraryEncoder, default_vocabulary, encoder, text_slices

CAPACITY = 4096
#: What a cut costs, in tokens of padding: none between documents.
SENTENCE_CUT, WORD_CUT = 12, 48
#: Where no sentence ends for so many tokens, cuts inside it are allowed at this distance.
LONGEST_STEP = 64
#: Tokens whose cuts are chosen together, and the shortest unpadded sequence before their end.
TOKENS_AT_ONCE, LEAST_POWER = 1 << 20, 256
SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"


def possible_cuts(ends: np.ndarray, sentences: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a sequence may end and what that costs.  ``ends`` are the documents'
    ends and ``sentences`` the sentences'.  The last ``capacity`` positions are all allowed,
    so that what is left over can be split into sequences without padding."""
    total = int(ends[-1])
    known = np.unique(np.concatenate([[0], ends, sentences]))
    gaps = np.diff(known)
    wide = np.flatnonzero(gaps > LONGEST_STEP)
    inside = [np.arange(known[i] + LONGEST_STEP, known[i + 1], LONGEST_STEP) for i in wide]
    cuts = np.unique(np.concatenate([known, *inside, np.arange(max(0, total - capacity), total)]))
    cost = np.full(len(cuts), WORD_CUT)
    cost[np.searchsorted(cuts, sentences)] = SENTENCE_CUT
    cost[np.searchsorted(cuts, ends)] = 0
    return cuts, cost


def choose_cuts(cuts: np.ndarray, cost: np.ndarray, capacity: int) -> np.ndarray:
    """The ends of the sequences with the least padding plus cutting cost, in order.

    best[j] = cost[j] + min(best[i] + capacity - (cuts[j] - cuts[i])) over the cuts i at most
    ``capacity`` before j.  best[i] + cuts[i] doesn't depend on j, so a queue that keeps it in
    rising order has the minimum in front.  A power of two needs no padding: best[i] alone."""
    total = int(cuts[-1])
    unpadded: dict[int, list[int]] = {}
    power = 1
    while power < capacity:
        i = np.searchsorted(cuts, cuts - power)
        fits = (cuts >= power) & (cuts[i] == cuts - power) & ((power >= LEAST_POWER) | (cuts > total - capacity))
        for j in np.flatnonzero(fits).tolist():
            unpadded.setdefault(j, []).append(int(i[j]))
        power *= 2
    at, price = cuts.tolist(), cost.tolist()
    best, came, queue = [0] * len(at), [0] * len(at), deque([(0, 0)])  # (best + position, cut)
    for j in range(1, len(at)):
        here = at[j]
        while at[queue[0][1]] < here - capacity:
            queue.popleft()
        least, i = queue[0]
        least += capacity - here
        for k in unpadded.get(j, ()):
            if best[k] < least:
                least, i = best[k], k
        best[j], came[j] = least + price[j], i
        key = best[j] + here
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    ends, j = [], len(at) - 1
    while j:
        ends.append(at[j])
        j = came[j]
    return np.array(ends[::-1], np.int64)


def pack(docs: list, tokens: list[bytes], is_end: np.ndarray, capacity: int, first_sequence: int) -> tuple[pa.RecordBatch, int]:
    """The pieces of some documents in their order, and how many sequences they fill."""
    ids = np.frombuffer(joined := b"".join(tokens), np.uint32)
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens)) // 4
    ends = lengths.cumsum()
    sequences = choose_cuts(*possible_cuts(ends, np.flatnonzero(is_end[ids]) + 1, capacity), capacity)
    stops = np.union1d(ends, sequences)
    starts = np.r_[0, stops[:-1]]
    doc, sequence = np.searchsorted(ends, starts, "right"), np.searchsorted(sequences, starts, "right")
    return pa.RecordBatch.from_pydict({
        "doc_id": pa.array([docs[i] for i in doc], pa.int64()), "start": starts - (ends - lengths)[doc], "length": stops - starts,
        "doc_tokens": lengths[doc], "sequence_id": first_sequence + sequence, "offset": starts - np.r_[0, sequences][sequence],
        "token_ids": pa.array([joined[4 * a : 4 * b] for a, b in zip(starts.tolist(), stops.tolist(), strict=True)], pa.binary()),
    }), len(sequences)


def pack_documents(docs: DataFrame, end_id: int, path: str | None = None, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack whole documents, each followed by the token ``end_id``, into sequences of at most
    ``capacity`` tokens (a power of two).  Returns one row per piece of a document: where it
    starts in its document, its length, the document's tokens, the sequence it lies in, its
    offset there, and its ``token_ids`` (little-endian unsigned 32-bit integers).

    Documents keep the order in which their partition has them, and no sequence crosses
    partitions.  Every token lies in one piece.  Cuts fall between documents or sentences
    where that costs little padding; long runs without a sentence's end may be cut inside.
    Null and empty texts are the end token alone.  Repeated rows are packed one by one, extra
    columns are ignored, and an empty table gives no rows."""
    path = path or default_vocabulary()

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(path, LibraryEncoder)
        is_end = np.zeros(max(max(words.strings), end_id) + 1, bool)
        is_end[[i for i, x in words.strings.items() if x.removesuffix(words.suffix).endswith((".", "!", "?", "…", "。"))]] = True
        end, sequence = end_id.to_bytes(4, "little"), TaskContext.get().partitionId() << 32
        ids: list = []
        tokens: list[bytes] = []
        size = 0
        for rows, texts in text_slices(batches):
            for doc, text in zip(rows.column(0).to_pylist(), texts, strict=True):
                ids.append(doc)
                tokens.append(words.encode(text) + end)
                size += len(tokens[-1])
                if size >= 4 * TOKENS_AT_ONCE:
                    pieces, used = pack(ids, tokens, is_end, capacity, sequence)
                    yield pieces
                    sequence, ids, tokens, size = sequence + used, [], [], 0
        if ids:
            yield pack(ids, tokens, is_end, capacity, sequence)[0]

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(packed, SCHEMA)
