"""Encoding against the tokenizers library, and packing as an exact round trip."""

import random
import tracemalloc

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelstats.llm import packing
from reelstats.llm.bpe import Encoder, LibraryEncoder, default_vocabulary, encode_documents
from reelstats.llm.packing import CAPACITY, choose_cuts, pack_documents

PARTS = ["a", "B", "é", "É", "é", "'s", "'T", " ", "\n", "\x1c", "\xa0", "İ", "Σ", "ς", "ß", "你", "🎉", "<|endoftext|>", "<|", "12", "٣", "!", "?.", "\x85",
         "ﬁ", "각", "\x00", "-", "the", "ing", "​", "\x7f", "\xad", "µ", "²", "~", "unbelievable"]
TEXTS = ["", None, "One. Two!  THREE?", " \n ", "x" * 5_000, "word " * 9_000, "A sentence ends here. " * 3_000, "same", "same"]


@pytest.mark.parametrize("kind", [Encoder, LibraryEncoder])
def test_ids_and_decoded_texts_equal_the_librarys(kind):
    library, own, draw = Tokenizer.from_file(default_vocabulary()), kind(default_vocabulary()), random.Random(3)
    for _ in range(4_000):
        text = "".join(draw.choices(PARTS, k=draw.randint(0, 12)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids, repr(text)
        assert own.decode(own.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_memory_stays_small_however_many_words_there_are():
    words = LibraryEncoder(default_vocabulary())
    texts = [" ".join(f"{''.join(chr(97 + int(x)) for x in str(i))}, " for i in range(at, at + 1_000)) for at in range(0, 400_000, 1_000)]
    tracemalloc.start()
    try:
        first = words.encode(texts[0])
        for text in texts:
            words.encode(text)
        assert tracemalloc.get_traced_memory()[1] < 60_000_000
    finally:
        tracemalloc.stop()
    assert words.encode(texts[0]) == first
    assert np.frombuffer(first, "<u4").tolist() == Tokenizer.from_file(default_vocabulary()).encode(texts[0], add_special_tokens=False).ids


def documents(spark):
    return spark.createDataFrame([(i, x, "clash", 7) for i, x in enumerate(TEXTS)], "doc_id long, text string, id string, token_ids int")


def test_pieces_hold_every_token_once_with_little_padding(spark):
    library = Tokenizer.from_file(default_vocabulary())
    pieces = sorted(pack_documents(documents(spark).coalesce(1), 2).collect(), key=lambda r: (r.doc_id, r.start))
    tokens, sequences = dict.fromkeys(range(len(TEXTS)), b""), {}
    for r in pieces:
        assert r.start == len(tokens[r.doc_id]) // 4 and r.length == len(r.token_ids) // 4 > 0
        tokens[r.doc_id] += r.token_ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        assert np.frombuffer(tokens[i], "<u4").tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 2]
    lengths = []
    for parts in sequences.values():
        parts.sort()
        assert [a for a, _ in parts] == [0, *np.cumsum([n for _, n in parts])[:-1]]
        lengths.append(sum(n for _, n in parts))
    assert max(lengths) <= CAPACITY
    assert sum(CAPACITY - n for n in lengths if n & (n - 1)) < 0.02 * sum(lengths)


def test_cuts_cost_as_little_as_an_exhaustive_search(monkeypatch):
    monkeypatch.setattr(packing, "LEAST_POWER", 1)  # any power of two may stand without padding
    draw = np.random.default_rng(4)
    for _ in range(50):
        cuts = np.r_[0, np.cumsum(draw.integers(1, 9, 12))]
        cost = draw.integers(0, 6, len(cuts))

        def price(i, j, cuts=cuts, cost=cost):
            size = int(cuts[j] - cuts[i])
            return 10**6 if size > 16 else cost[j] + (0 if size & (size - 1) == 0 else 16 - size)

        best = [0]
        for j in range(1, len(cuts)):
            best.append(min(best[i] + price(i, j) for i in range(j)))
        chosen = [0, *np.searchsorted(cuts, choose_cuts(cuts, cost, 16))]
        total = sum(price(i, j) for i, j in zip(chosen, chosen[1:], strict=False))
        assert total == best[-1]


def test_empty_tables_and_clashing_columns(spark):
    docs = documents(spark)
    assert encode_documents(docs, decode=True).columns == ["doc_id", "token_ids", "decoded"]
    assert encode_documents(docs).count() == len(TEXTS)
    assert encode_documents(docs.limit(0)).collect() == pack_documents(docs.limit(0), 2).collect() == []
