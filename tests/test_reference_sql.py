"""Every job that SQL can state is compared with its reference SQL (DuckDB)
on the smallest table folder and on the folder of odd rows."""

import pytest

from reelflow.plans import (fetching, quality,
                            )
from support import assert_same_rows


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
def test_column_null_profile(spark, data_dir, sub):
    folder = f"{data_dir}/{sub}"
    df = quality.column_null_profile_job(spark, folder)
    assert df.count() == 28
    assert_same_rows(df, folder, quality.COLUMN_NULL_PROFILE_SQL)


def test_fetch_summary_sums_to_requested_ids(spark, data_dir):
    folder = f"{data_dir}/odd"
    summary = fetching.fetch_outcome_summary_job(spark, folder)
    requested = (spark.read.parquet(f"{folder}/movie_requests.parquet")
                      .filter("movie_id IS NOT NULL").select("movie_id").distinct().count())
    assert sum(r["ids"] for r in summary.collect()) == requested
