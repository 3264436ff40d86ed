"""The corpus pipeline on a small table of made-up documents."""

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, scratch):
    words = {"en": "the owner of house went to town and saw king boat tree well".split(), "fr": "le chat est dans une maison avec trois petits oiseaux qui chantent".split()}
    draw = random.Random(1)
    texts = {i: " ".join(draw.choices(words["en" if i % 2 else "fr"], k=60)).capitalize() + "." for i in range(10, 90)}
    texts |= {1: texts[11], 3: "### $$$ ||| " * 50, 4: None, 5: f"{texts[13]} {texts[15]} password = abcdefghijklmnop", 6: "1234 5678"}
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(i, x, "en" if i % 2 else "fr", "s", len(x or "")) for i, x in texts.items()], schema).write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[2:4]:
        docs = stage(spark, docs, scratch)
    left = {r.doc_id: r.text for r in docs.collect()}
    assert set(left) == set(texts) - {11} and "abcdefghijklmnop" not in left[5] and docs.columns == [x.split()[0] for x in schema.split(", ")]
    packed = {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()}
    assert packed == set(texts) - {11, 3, 4, 6}


def test_documents_stay_if_no_language_can_be_learned(spark, scratch):
    texts = {1: "The owner of the house went to town.", 2: "Le chat est dans la maison.", 3: None, 4: "1234 5678", 5: ""}
    docs = spark.createDataFrame([(i, x, None) for i, x in texts.items()], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_identified(spark, docs, scratch).collect()} == {1, 2}


def test_secrets_are_masked_in_documents_without_an_id(spark, scratch):
    text = "password = abcdefghijklmnop"  # made up for the test
    docs = spark.createDataFrame([(None, text, 27), (None, "no secret", 9), (1, text, 27), (1, None, 0)], "doc_id long, text string, n_chars long")
    left = sorted(map(tuple, corpus_pipeline.mask_secrets(spark, docs, scratch).collect()), key=str)
    masked = "password = [REDACTED]"
    assert left == sorted([(None, masked, 21), (None, "no secret", 9), (1, masked, 21), (1, None, 0)], key=str)


def test_every_secret_that_the_scan_finds_is_masked_whole(spark, scratch, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "work_area", lambda spark, name: f"{scratch}/{name}")
    key = "AKIA" + "0" * 16 + "abcdef"  # made up for the test: its digits belong to two secrets
    texts = [f"é {key} é", f"token={key}/{'1' * 16}-x, {'2' * 16}", f"token={key}/{'1' * 16}-x, {'2' * 16}", "no secret", None]
    docs = spark.createDataFrame([(i, x, 0) for i, x in enumerate(texts)], "doc_id long, text string, n_chars long")
    left = {r.doc_id: r.text for r in corpus_pipeline.mask_secrets(spark, docs, scratch).collect()}
    twice = "token=[REDACTED], [REDACTED]"
    assert left == {0: "é [REDACTED] é", 1: twice, 2: twice, 3: "no secret", 4: None}
    assert spark.read.parquet(f"{scratch}/secret-ledger").count() == 4  # each distinct text was scanned once


def test_one_document_of_each_group_stays_whatever_its_id(spark, scratch):
    one, two, three = ("the owner of the house went to town", "le chat est dans une maison", "seven boats left the harbour at dawn")
    rows = [(1, one), (1, one), (None, one), (2, one), (None, two), (None, two), (2, three), (5, None), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = corpus_pipeline.keep_first_copies(spark, docs, scratch).collect()
    assert sorted(map(tuple, left), key=str) == sorted([(1, one), (None, two), (2, three), (4, None)], key=str)
