"""Licence notices in texts, found through the rarest words of known notices.

Every notice has a key phrase that must stand in a text.  The corpus tells how rare the words
of the notices are.  The rarest word of a phrase is looked up in each text; every place where it
stands says where the whole notice would begin, and the other rare words of the notice are looked
for at their distance from there.  The phrase itself is then verified word by word."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What separates words, after A-Z have become lower case.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Words of a notice that are compared, its rarest ones.
RARE_WORDS = 6


class Notice(NamedTuple):
    """A notice in lower-case words; ``phrase`` is part of ``words``."""

    label: str
    phrase: str
    words: str


#: Short statements of a licence: the phrase alone already tells.
STATEMENTS = [
    Notice("gpl", "gnu general public license", "this work is licensed under the gnu general public license version 3"),
    Notice("apache", "apache license", "licensed under the apache license version 2 0"),
    Notice("cc-by", "cc by", "this work is licensed under cc by 4 0"),
    Notice("mit", "mit license", "released under the mit license"),
]
#: Variants of those licences, and the notices that the licences' own texts contain.
NOTICES = [
    Notice("cc-by-nc", "cc by nc", "this work is licensed under cc by nc 4 0"),
    Notice("cc-by-sa", "cc by sa", "this work is licensed under cc by sa 4 0"),
    Notice("cc-by", "creative commons attribution", "licensed under a creative commons attribution 4 0 international license"),
    Notice("lgpl", "gnu lesser general public license", "under the terms of the gnu lesser general public license as published by the free software foundation"),
    Notice("mpl", "mozilla public license", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    Notice("mit", "permission is hereby granted free of charge",
           "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Notice("bsd", "redistribution and use in source and binary forms",
           "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
]


def words_of(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())
    return F.array_remove(F.split(lower, BETWEEN_WORDS), "")


def texts_holding(docs: DataFrame, words: Sequence[str], text_col: str = "text") -> dict[str, int]:
    """How many texts hold each of the given words; a word in none is left out."""
    held = F.array_intersect(words_of(F.col(text_col)), F.array(*map(F.lit, words)))
    return {r.word: r["count"] for r in docs.select(F.explode(held).alias("word")).groupBy("word").count().collect()}


def rare_places(notice: Notice, frequency: Mapping[str, int]) -> tuple[int, list[int]]:
    """Where the rarest word of the phrase stands in the notice, and where its rarest words do."""
    words, phrase = notice.words.split(), notice.phrase.split()
    first = next(i for i in range(len(words)) if words[i : i + len(phrase)] == phrase)
    order = sorted(range(len(words)), key=lambda i: (frequency.get(words[i], 0), i))
    return next(i for i in order if first <= i < first + len(phrase)), order[:RARE_WORDS]


def places(words: Column, notice: Notice, frequency: Mapping[str, int], seeds: Column) -> Column:
    """Every place of the notice's phrase as (start, phrase, label, share): the phrase's first word,
    and the share of the notice's rare words that stand in their place around it.

    ``seeds`` are the places of looked-up words in ``words``."""
    seed, rare = rare_places(notice, frequency)
    expected, phrase = notice.words.split(), notice.phrase.split()
    first = next(i for i in range(len(expected)) if expected[i : i + len(phrase)] == phrase)

    def stands(at: Column, i: int) -> Column:
        return F.coalesce(F.get(words, at + (i - seed)) == expected[i], F.lit(False))

    def whole(at: Column) -> Column:
        found = stands(at, seed)
        for i in range(first, first + len(phrase)):
            found = found & stands(at, i)
        return found

    def place(at: Column) -> Column:
        agreeing = sum((stands(at, i).cast("int") for i in rare), F.lit(0))
        return F.struct((at + (first - seed)).alias("start"), F.lit(notice.phrase).alias("phrase"), F.lit(notice.label).alias("label"),
                        (agreeing / F.lit(len(rare))).alias("share"))

    return F.transform(F.filter(seeds, whole), place)


def find_licenses(docs: DataFrame, notices: Sequence[Notice] = (*STATEMENTS, *NOTICES), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, places) of every row: its number of words, and each place of a notice's phrase
    as (start, phrase, label, share), in the order of the notices and then of the text.

    Whole texts are searched.  Null and empty texts have no words and no places, repeated rows
    give repeated results, rows may lack an id, and other columns are ignored."""
    frequency = texts_holding(docs, sorted({x for notice in notices for x in notice.words.split()}), text_col)
    looked_up = sorted({notice.words.split()[rare_places(notice, frequency)[0]] for notice in notices})
    words = docs.select(F.col(id_col), words_of(F.col(text_col)).alias("words"))
    known = F.transform("words", lambda word, i: F.when(word.isin(looked_up), i))
    seeds = words.select("*", F.filter(known, lambda i: i.isNotNull()).alias("seeds"))
    found = F.concat(*[places(F.col("words"), notice, frequency, F.col("seeds")) for notice in notices])
    none = F.array().cast("array<struct<start: int, phrase: string, label: string, share: double>>")
    return seeds.select(id_col, F.size("words").cast("long").alias("n_words"), F.when(F.size("seeds") > 0, found).otherwise(none).alias("places"))
