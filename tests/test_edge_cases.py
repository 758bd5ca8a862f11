"""Hand-built rows for the cleaning and ranking rules.  All records here are
made up for the tests."""

import math

import pytest
from pyspark.sql import functions as F

from reelflow.functions import values
from reelflow.operators import cleaning, ranking
from reelflow.plans import movies
from support import cast, crew, full_record, record, records_df, ts


def test_flatten_joins_names_and_keeps_empty_slots(spark):
    rows = [record(id=1, fetched_at=ts("2026-03-01 00:00:00"),
                   genres=[{"id": 1, "name": "a"}, {"id": 2, "name": None}, {"id": 3, "name": "b"}],
                   production_countries=[{"iso_3166_1": "x", "name": "a"}, {"iso_3166_1": "y", "name": None},
                                         {"iso_3166_1": "z", "name": "b"}],
                   origin_country=[None, "US"],
                   credits={"cast": [], "crew": [crew(1, "P", "Producer")]}),
            record(id=2, fetched_at=ts("2026-03-01 00:00:00"), genres=[],
                   production_countries=[{"iso_3166_1": "x", "name": None}], origin_country=[None],
                   credits={"cast": None, "crew": [crew(1, "D", "director"), crew(2, "E", "Director"),
                                                   crew(3, "F", "Co-Director")]}),
            record(id=3, fetched_at=ts("2026-03-01 00:00:00"), credits=None)]
    got = {r["id"]: r for r in movies.flatten_records(records_df(spark, rows)).collect()}
    assert got[1]["genres"] == "a||b"
    assert got[1]["production_countries"] == "a|b"
    assert got[1]["origin_country"] == "US"
    assert got[1]["director"] == "" and got[1]["cast"] is None
    assert (got[1]["cast_size"], got[1]["crew_size"]) == (0, 1)
    assert got[2]["genres"] is None
    assert got[2]["production_countries"] == "" and got[2]["origin_country"] == ""
    assert got[2]["director"] == "E"
    assert got[3]["director"] is None and got[3]["cast_size"] == 0 and got[3]["crew_size"] == 0


def test_release_dates_parse_strictly(spark):
    texts = ["2019-02-30", "2019-02-03", "03/14/2011", "", " 2019-02-03", "2019-2-3", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(values.iso_date("s")).collect()]
    assert [str(d) if d else None for d in got] == [None, "2019-02-03", None, None, None, None, None]


def test_numbers_that_do_not_parse_become_null(spark):
    df = spark.createDataFrame([("x",), (" 12 ",), ("NaN",)], "s string")
    got = [r[0] for r in df.select(values.to_double("s")).collect()]
    assert got[0] is None and got[1] == 12.0 and math.isnan(got[2])


@pytest.mark.parametrize("dollars,millions", [(0, None), (49, 0.0), (50, 0.0001), (150, 0.0002),
                                              (9_999_950, 10.0), (-150, -0.0002)])
def test_millions_round_half_away_from_zero(spark, dollars, millions):
    df = spark.createDataFrame([(float(dollars),)], "b double")
    got = df.select(values.in_millions(values.zero_to_null("b"))).first()[0]
    assert got == millions


def test_placeholders_trim_only_spaces(spark):
    df = spark.createDataFrame([(" NO DATA ",), (" kept ",), ("\t",), ("No Tagline",), ("",)], "t string")
    got = [r[0] for r in df.select(values.placeholder_to_null("t")).collect()]
    assert got == [None, " kept ", "\t", None, None]


def test_rating_without_votes_is_hidden(spark):
    df = spark.createDataFrame([(7.0, 0.0), (7.0, None), (7.0, 3.0)], "a double, c double")
    got = [r[0] for r in df.select(values.null_unless_counted("a", "c")).collect()]
    assert got == [None, 7.0, 7.0]


def test_latest_fetch_wins_even_when_emptier(spark):
    rows = [full_record(1, ts("2026-03-01 00:00:00")),
            record(id=1, status="Released", title="Late but broken", fetched_at=ts("2026-03-05 00:00:00")),
            full_record(2, ts("2026-03-01 00:00:00")), full_record(2, ts("2026-03-01 00:00:00"))]
    clean = movies.clean(records_df(spark, rows))
    assert [r["id"] for r in clean.collect()] == [2.0]


def test_clean_ignores_input_order_and_partitioning(spark):
    rows = [full_record(i % 7, ts(f"2026-03-{1 + i % 20:02d} 00:00:00"), popularity=float(i)) for i in range(60)]
    a = movies.clean(records_df(spark, rows)).collect()
    b = movies.clean(records_df(spark, list(reversed(rows))).repartition(5)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert len({r["id"] for r in a}) == len(a)


def test_min_filled_counts_nan_and_empty_text(spark):
    df = spark.createDataFrame([(1.0, float("nan"), "", None), (None, None, "", None)],
                               "a double, b double, c string, d string")
    assert cleaning.min_filled(df, ["a", "b", "c", "d"], 3).count() == 1


def test_released_is_case_sensitive(spark):
    df = spark.createDataFrame([("Released",), ("released",), (None,)], "status string")
    assert cleaning.keep_equal(df, "status", "Released").count() == 1


def test_lowest_lists_put_unknown_first(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, None), (3.0, -3.0)], "id double, profit double")
    got = [r["profit"] for r in ranking.top_k(df, "profit", ascending=True).collect()]
    assert got == [None, -3.0, 5.0]
    got = [r["profit"] for r in ranking.top_k(df, "profit", ascending=True, drop_nulls=True).collect()]
    assert got == [-3.0, 5.0]


def test_cast_order_is_array_order(spark):
    rows = [record(id=1, fetched_at=ts("2026-03-01 00:00:00"),
                   credits={"cast": [cast(2, "Second ", order=2), cast(1, "First|Part", order=1),
                                     cast(2, "Second ", order=2)], "crew": []})]
    got = movies.flatten_records(records_df(spark, rows)).first()
    assert got["cast"] == "Second |First|Part|Second " and got["cast_size"] == 3
