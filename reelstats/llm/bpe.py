"""Byte-pair encoding and decoding of document texts with a published vocabulary file."""

from __future__ import annotations

import heapq
import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Distinct words a worker remembers before it starts afresh, and the longest one it keeps.
CACHED_WORDS, CACHED_LENGTH = 1_000_000, 48
#: The same where merges are cheap, so that memory matters more than a word worked out again.
CACHED_CHEAP_WORDS = 150_000
#: Characters handled at once, which bounds a worker's memory.
CHARS_AT_ONCE = 4_000_000
VOCABULARY = "word_bpe_49k.json"


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte: printable Latin-1 stands
    for itself, and the other bytes are numbered from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(x if x in printable else next(others)) for x in range(256)]


LETTERS = byte_letters()
BYTES = {x: i for i, x in enumerate(LETTERS)}
LATIN = "".join(map(chr, range(256)))
BEYOND_LATIN = re.compile(r"[^\x00-\xff]")


def latin_pattern(pattern: regex.Pattern) -> re.Pattern | regex.Pattern:
    """A pattern with the same matches in Latin-1 texts, where ``re`` takes half the time if
    Unicode's classes are written out.  Returns ``pattern`` itself if that changes a match."""
    plain = re.compile(re.sub(r"\\[pP]\{\w+\}|\\s", lambda name: re.escape("".join(regex.findall(name[0], LATIN))), pattern.pattern))
    pairs = "".join(a + b for a in LATIN for b in LATIN)
    return plain if plain.findall(pairs) == pattern.findall(pairs) else pattern


class Encoder(dict):
    """Token ids of words, as little-endian 32-bit integers, worked out when first asked for.

    The vocabulary file says how words are normalized and split.  A token never spans white
    space, so a text is the sequence of its words."""

    most_words = CACHED_WORDS

    def __init__(self, path: str) -> None:
        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, added = spec["model"], spec["added_tokens"]
        if model["type"] != "BPE" or spec["decoder"] or any(model.get(x) for x in ("dropout", "byte_fallback", "ignore_merges")):
            raise ValueError(f"{path}: only plain byte-pair vocabularies without a decoder are supported")
        library = Tokenizer.from_file(path)
        self.normalize, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.vocabulary, self.suffix = model["vocab"], model["end_of_word_suffix"] or ""
        pairs = [tuple(x.split(" ") if isinstance(x, str) else x) for x in model["merges"]]
        self.ranks = {(self.vocabulary[a], self.vocabulary[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [self.vocabulary[a + b] for a, b in pairs]
        self.special = {x["content"]: x["id"] for x in added}
        self.special_pattern = re.compile(f"({'|'.join(map(re.escape, self.special))})")
        self.shortest = min(map(len, self.special), default=0)
        self.strings = {i: x for x, i in (self.vocabulary | self.special).items()}
        self.pieces: dict[str, bytes] = {}

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply the best-ranked merge, leftmost first, until none is left.

        Symbols form a doubly linked list, and a queue holds the possible merges as rank and
        place in one number.  A merge makes the queued ones of its neighbours stale; they are
        skipped when they come up."""
        n, ranks = len(symbols), self.ranks
        queue = [ranks[pair] * n + i for i, pair in enumerate(zip(symbols, symbols[1:], strict=False)) if pair in ranks]
        if not queue:
            return symbols
        after, before = [*range(1, n), -1], [*range(-1, n - 1)]
        heapq.heapify(queue)
        while queue:
            rank, i = divmod(heapq.heappop(queue), n)
            j = after[i]
            if j < 0 or ranks.get((symbols[i], symbols[j])) != rank:
                continue
            symbols[i] = found = self.merged[rank]
            symbols[j] = -1
            after[i] = k = after[j]
            if k >= 0:
                before[k] = i
                if (pair := (found, symbols[k])) in ranks:
                    heapq.heappush(queue, ranks[pair] * n + i)
            if (h := before[i]) >= 0 and (pair := (symbols[h], found)) in ranks:
                heapq.heappush(queue, ranks[pair] * n + h)
        return [x for x in symbols if x >= 0]

    def merged_ids(self, piece: str) -> list[int]:
        symbols = [*piece[:-1], piece[-1] + self.suffix]
        return self.merge([self.vocabulary[x] for x in symbols if x in self.vocabulary])

    def piece(self, piece: str) -> bytes:
        """Ids of one piece of a word, given in the vocabulary's letters for bytes."""
        if (found := self.pieces.get(piece)) is None:
            found = array("I", self.merged_ids(piece)).tobytes()
            if len(piece) <= CACHED_LENGTH:
                if len(self.pieces) >= self.most_words:
                    self.pieces.clear()
                self.pieces[piece] = found
        return found

    def split_word(self, word: str) -> list[str]:
        """The library normalizes and splits; for Latin-1 that is lower case and its pattern."""
        if max(word) < "\u0100":
            pieces = self.pattern.findall(word.lower())
            return pieces if word.isascii() and word.isprintable() else ["".join(map(LETTERS.__getitem__, x.encode())) for x in pieces]
        return [piece for piece, _ in self.split(self.normalize(word))]

    def __missing__(self, word: str) -> bytes:
        found = b""
        for part in self.special_pattern.split(word) if self.special and len(word) >= self.shortest else [word]:
            if part in self.special:
                found += self.special[part].to_bytes(4, "little")
            elif part:
                found += b"".join(map(self.piece, self.split_word(part)))
        if len(word) <= CACHED_LENGTH:
            if len(self) >= self.most_words:
                self.clear()
            self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        # str.split() also splits at these four, which are symbols to the vocabulary's rules
        if any(x in text for x in "\x1c\x1d\x1e\x1f"):
            return b"".join(map(self.__getitem__, re.split(r"[^\S\x1c-\x1f]+", text)))
        return b"".join(map(self.__getitem__, text.split()))

    def decode(self, ids: bytes) -> str:
        """The vocabulary's strings, joined by blanks as the file names no other decoder."""
        return " ".join(map(self.strings.__getitem__, memoryview(ids).cast("I")))


class LatinPieces(dict):
    """Token ids of pieces of words as they stand in lower-cased Latin-1 texts."""

    def __init__(self, library: tiktoken.Encoding) -> None:
        super().__init__()
        self.library = library

    def __missing__(self, piece: str) -> bytes:
        found = array("I", self.library.encode_ordinary(piece + "\n")).tobytes()
        if len(piece) <= CACHED_LENGTH:
            if len(self) >= CACHED_CHEAP_WORDS:
                self.clear()
            self[piece] = found
        return found


class LibraryEncoder(Encoder):
    """The same ids with the merges done by ``tiktoken``, several times faster.

    It knows no word ends, so a line feed, which no word holds, stands for them.  Latin-1 texts
    are split into pieces at once: far fewer of these differ than words with their punctuation."""

    most_words = CACHED_CHEAP_WORDS

    def __init__(self, path: str) -> None:
        super().__init__(path)
        ranks = {bytes(map(BYTES.__getitem__, x.removesuffix(self.suffix))) + b"\n" * x.endswith(self.suffix): i for x, i in self.vocabulary.items()}
        if len(ranks) < len(self.vocabulary) or self.merged != sorted(self.merged):
            raise ValueError(f"{path}: its ids must follow the order of its merges")
        self.library = tiktoken.Encoding(path, pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self.latin_pieces, self.latin_pattern = LatinPieces(self.library), latin_pattern(self.pattern)

    def merged_ids(self, piece: str) -> list[int]:
        text = piece if piece.isascii() else bytes(map(BYTES.__getitem__, piece)).decode()
        return self.library.encode_ordinary(text + "\n")

    def encode(self, text: str) -> bytes:
        if BEYOND_LATIN.search(text) or any(x in text for x in self.special):
            return super().encode(text)
        return b"".join(map(self.latin_pieces.__getitem__, self.latin_pattern.findall(text.lower())))


@lru_cache(maxsize=2)
def encoder(path: str, kind: type[Encoder] = Encoder) -> Encoder:
    """One per worker process, so that its words outlive a task."""
    return kind(path)


def text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """A few rows at a time, with the texts in their second column; null becomes empty."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * CHARS_AT_ONCE / max(batch.column(1).nbytes, 1)))
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            yield part, [x or "" for x in part.column(1).to_pylist()]


def encode_documents(docs: DataFrame, path: str | None = None, decode: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id and ``token_ids`` (little-endian unsigned 32-bit integers, one after
    another); with ``decode`` also ``decoded``, the text that those ids stand for.

    Whole texts are encoded, whatever their length; null counts as empty and gives no ids.
    Repeated rows are encoded one by one, and extra columns are ignored.  ``path`` is the
    vocabulary file, readable on every worker; by default the one in ``TOKENIZER_DIR``."""
    path = path or default_vocabulary()

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(path)
        for rows, texts in text_slices(batches):
            tokens = [words.encode(x) for x in texts]
            columns = {"id": rows.column(0), "token_ids": pa.array(tokens, pa.binary())}
            if decode:
                columns["decoded"] = pa.array(map(words.decode, tokens), pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encoded, "id long, token_ids binary" + ", decoded string" * decode).withColumnRenamed("id", id_col)
