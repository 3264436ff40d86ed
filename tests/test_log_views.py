"""Log folders and line cleaners in SQL.  All lines are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F
from reelstats.plans.logs import movie_line_cleaner
from reelstats.sources.log_views import create_cleaners, create_log_views

LOGS = {
    "ratings/a b+%1.dat": "﻿1::10::4.5::100\r\n\nbad\n1::10::NaN::100\n2::11::3::200\n2::11::3::200\n",
    "ratings/deep/b.dat": "3::12::5::300\n",
    "tags/t.dat": '1::10::"so, so::100\n1::13::::100\n1::10::a::b::100\n',
    "movies/m.dat": "10::Harbor (1998) x::Drama::\n12::No year\nx::y::z\n",
}


@pytest.fixture
def logs(scratch):
    for name, text in LOGS.items():
        os.makedirs(os.path.dirname(f"{scratch}/{name}"), exist_ok=True)
        with open(f"{scratch}/{name}", "w", newline="") as file:
            file.write(text)
    return scratch


def test_lines_keep_their_numbers_when_a_file_is_read_in_parts(spark, scratch):
    os.makedirs(f"{scratch}/ratings")
    with open(f"{scratch}/ratings/a.dat", "w") as file:
        file.writelines(f"{i}::1::3::{i}\n" for i in range(1, 3001))
    create_log_views(spark, scratch)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        assert spark.sql("SELECT count(*) FROM ratings_log WHERE line_no = user_id").first()[0] == 3000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_new_files_show_and_unused_columns_cost_nothing(spark, scratch):
    create_log_views(spark, scratch)
    assert spark.sql("SELECT * FROM ratings_log").collect() == []
    with open(f"{scratch}/ratings/new.dat", "w") as file:
        file.write("1::10::4.5::100\n")
    statement = spark.sql("SELECT movie_id FROM ratings_log WHERE movie_id = 10")
    assert [tuple(r) for r in statement.collect()] == [(10,)]
    plan = statement._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "Exchange" not in plan and "Join" not in plan and "Python" not in plan


def test_cleaners_by_name(spark):
    create_cleaners(spark)
    lines = ["7::Harbor (1998)::Drama", "7::Harbor (0098) (1999)::x::Drama::::", "07::a", "a::b::c", "", "1::::"]
    rows = spark.createDataFrame([(x,) for x in lines], "value STRING")
    got = rows.selectExpr("clean_movie_line(value) AS cleaned", "tab_separated(value) AS tabbed")
    assert [r.cleaned for r in got.collect()] == [r[0] for r in rows.select(movie_line_cleaner(F.col("value"))).collect()]
    assert [r.tabbed for r in got.collect()] == [x.replace("::", "\t") for x in lines]
    assert "Python" not in got._jdf.queryExecution().executedPlan().toString()
