"""Drawing documents like a target, ranked search and licence notices, against plain versions.
All texts are made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstats.llm import jobs, lexical_search, license_scan, resampling
from reelstats.llm.license_scan import NOTICES, STATEMENTS

WORDS = "the old owner of house went to town saw king Boat tree well é1 ñandú 42 x y z".split()


def made_up_texts(rows, seed=1, longest=60):
    draw = random.Random(seed)
    texts = [" ".join(draw.choices(WORDS, range(len(WORDS), 0, -1), k=draw.randint(0, longest))) for _ in range(rows)]
    return [*texts, *texts[:3], None, "", " \0.,", "the " * 30_000, "É" * 40_000, "Kelvin K sign_x"]


def table(spark, texts, name="doc_id"):
    """With an extra column for every name that the operators use themselves."""
    clashing = ["id", "score", "rank", "weight", "place", "part", "able", "shard", "terms", "length", "words", "places", "n_words", "label"]
    rows = spark.createDataFrame(list(enumerate(texts)), f"{name} long, text string")
    return rows.select("*", *[F.lit("x").alias(x) for x in clashing]).repartition(3)


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_draw_equals_plain_version(spark, longest):
    texts, wanted = made_up_texts(80), ["king boat tree", "KING saw\nthe boat", None, ""]

    def buckets(text):
        own = words(text)
        return [crc32(" ".join(own[i : i + n]).encode()) % 50 for n in range(1, longest + 1) for i in range(len(own) - n + 1)]

    corpus, target = Counter(b for x in texts for b in buckets(x)), Counter(b for x in wanted for b in buckets(x))
    total, aim = sum(corpus.values()), sum(target.values())
    gain = {b: math.floor(1000 * math.log((target[b] + 1) * (total + 50) / ((corpus[b] + 1) * (aim + 50)))) for b in range(50)}
    rows = {}
    for i, text in enumerate(texts):
        draw = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(gain[b] for b in buckets(text))
        rows[i] = [i, len(buckets(text)), weight, weight + math.floor(-1000 * math.log(-math.log(draw))), None]
    able = sorted((x for x in rows.values() if len(words(texts[x[0]])) >= 20), key=lambda x: (-x[3], x[0]))
    for place, row in enumerate(able[: 30 * len(able) // 100], 1):
        row[4] = place
    got = resampling.draw_like_target(table(spark, texts), table(spark, wanted), 30, "7", longest, 50)
    assert sorted(map(list, got.collect())) == list(rows.values()) and sum(x[4] is not None for x in rows.values()) > 10


def test_runs_never_reach_into_the_next_text():
    texts = [b"a b", b"", b"c", b"d e f"]
    joined = resampling.hashed_runs(texts, 3, 1 << 32, resampling.WordHashes())
    single = [resampling.hashed_runs([x], 3, 1 << 32, resampling.WordHashes()) for x in texts]
    assert sorted(zip(*joined[:2], strict=True)) == sorted((i, b) for i, x in enumerate(single) for b in x[1])
    assert joined[2].tolist() == [2, 0, 1, 3]


def test_draw_without_rows_ids_or_target(spark):
    docs, none = table(spark, ["the owner went to town " * 5] * 10), table(spark, [])
    assert resampling.draw_like_target(none, docs, 10, "1").collect() == []
    assert {r["rank"] for r in resampling.draw_like_target(docs, none, 10, "1").collect()} == {None, 1}
    nameless = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert sorted(r["rank"] or 0 for r in resampling.draw_like_target(nameless, docs, 50, "1").collect()) == [0] * 5 + [1, 2, 3, 4, 5]


def plain_search(texts, items, k):
    terms = [words(x) for x in texts]
    n, total, held = sum(map(bool, terms)), sum(map(len, terms)), Counter(w for x in terms for w in set(x))
    result = []
    for item, text in enumerate(items):
        scores = []
        for i, own in enumerate(terms):
            times, score = Counter(own), 0
            for w in words(text):
                if times[w]:
                    spread = 75 + 25 * len(own) * n // total
                    score += math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1))) * (10**9 * times[w] // (1000 * times[w] + 12 * spread))
            scores.append((-score, i))
        result += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(x for x in scores if x[0])[:k], 1)]
    return result


@pytest.mark.parametrize("pairs", [2_000_000, 150])
def test_search_equals_plain_version(spark, monkeypatch, pairs):
    monkeypatch.setattr(lexical_search, "SHARD_PAIRS", pairs)
    monkeypatch.setattr(lexical_search, "SMALL", 2)
    monkeypatch.setattr(lexical_search, "AT_ONCE", 4)
    texts = made_up_texts(150) + ["king boat"] * 40  # many equal scores
    items = ["KING boat", "the the old tree", "nothing_known here", None, "", " ".join(WORDS), "é1 42 ñandú"]
    got = lexical_search.search_texts(table(spark, texts), table(spark, items, "item_id"), 5)
    assert sorted(map(tuple, got.collect())) == plain_search(texts, items, 5)


def test_search_in_several_blocks_of_items(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", 20)
    texts, items = made_up_texts(30), ["king boat tree well", "old owner of the house", "town"]
    got = lexical_search.search_texts(table(spark, texts), table(spark, items, "item_id"), 3)
    assert sorted(map(tuple, got.collect())) == plain_search(texts, items, 3)


def test_search_of_nothing(spark):
    docs, none = table(spark, ["king", None]), table(spark, [])
    assert lexical_search.search_texts(none, docs.withColumnRenamed("doc_id", "item_id"), 3).collect() == []
    assert lexical_search.search_texts(docs, none.withColumnRenamed("doc_id", "item_id"), 3).collect() == []


def test_intervals_that_cannot_win_are_never_split(monkeypatch):
    """Twenty documents hold all terms, and the others hold one each."""
    scored = []
    whole = lexical_search.Shard.score_all
    monkeypatch.setattr(lexical_search.Shard, "score_all", lambda self, *a: scored.append(whole(self, *a)) or scored[-1])
    documents, terms = 200_000, 5
    rare = np.random.default_rng(1).choice(documents, 20, replace=False)
    pairs = np.unique(np.concatenate([np.arange(documents) * terms + np.arange(documents) % terms, *(rare * terms + t for t in range(terms))]))
    impact = np.where(np.isin(pairs // terms, rare), 1001, 1000)
    shard = lexical_search.Shard(pairs % terms, pairs // terms, impact, documents)
    found, score = shard.search(np.arange(terms), np.ones(terms, np.int64), 20)
    assert found.tolist() == sorted(rare.tolist()) and set(score.tolist()) == {5005}
    assert sum(len(x[0]) for x in scored) < documents / 20


def test_licenses_against_a_plain_scan(spark):
    notices = [*STATEMENTS, *NOTICES]
    draw = random.Random(3)
    pieces = [x.words.upper() for x in notices] + [x.phrase for x in notices] + "gnu general public license mit cc by nc apache , \n é".split()
    texts = [" ".join(draw.choices(pieces, k=draw.randint(0, 12))) for _ in range(150)] + made_up_texts(5) + ["license " * 20_000, "CC-BY, cc_by\tcc by"]
    expected = {}
    for i, text in enumerate(texts):
        own = words(text)
        found = [(at, x.phrase, x.label) for x in notices for at in range(len(own)) if own[at : at + len(x.phrase.split())] == x.phrase.split()]
        expected[i] = len(own), sorted(found)
    got = license_scan.find_licenses(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, sorted(x[:3] for x in r.places)) for r in got} == expected
    whole = {x.words: 1.0 for x in notices}
    shares = license_scan.find_licenses(table(spark, list(whole))).select(F.array_max(F.col("places")["share"])).collect()
    assert {r[0] for r in shares} == {1.0}


def test_license_report(spark, scratch):
    texts = ["Released under the MIT License. And CC BY-NC 4.0, mit license", "the apache", None]
    table(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    got = sorted(map(tuple, jobs.document_licenses(spark, scratch).collect()))
    assert got[0][:7] == (0, 13, 3, 3, 11, "cc-by,mit", "cc-by,cc-by-nc,mit") and 0 < got[0][7] <= 1
    assert got[1:] == [(1, 2, 0, None, None, "", "", 0.0), (2, 0, 0, None, None, "", "", 0.0)]
    table(spark, []).write.parquet(f"{scratch}/none/documents.parquet")
    assert jobs.document_licenses(spark, f"{scratch}/none").collect() == []
