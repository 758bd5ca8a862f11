"""Jobs that store what they find.  All rows here are made up for the tests."""

import datetime
import json

from pyspark.sql import types as T

from reelflow import config
from reelflow.plans import fetching
from reelflow.sources import versions


def test_validated_lines_keep_records_and_quarantined_text(spark, tmp_path):
    lines = [json.dumps({"id": 7, "title": "Seven"}), "{broken", "", json.dumps({"title": "no id"})]
    rows = [("a.jsonl", i, line) for i, line in enumerate(lines, 1)]
    (spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
          .write.parquet(f"{tmp_path}/landed_lines.parquet"))
    verdicts = {r.line_no: r.verdict for r in fetching.validate_landed_lines_job(spark, str(tmp_path)).collect()}
    assert verdicts == {1: "ok", 2: "malformed", 3: "blank", 4: "no_id"}

    stored = versions.latest_version(spark, config.table_location(spark, str(tmp_path), "validated_lines"))
    assert [(r.id, r.title) for r in fetching.usable_records(spark, stored).collect()] == [(7, "Seven")]
    kept_text = {r.line_no: r.line for r in spark.read.parquet(stored).collect()}
    assert kept_text == {1: None, 2: lines[1], 3: None, 4: lines[3]}


def test_new_versions_sort_after_all_others(spark, tmp_path):
    table = str(tmp_path / "table")
    ahead = f"{table}/v=99990101000000000000-aaaaaaaa"  # written by a machine whose clock runs ahead
    spark.range(1).write.parquet(ahead)
    assert versions.latest_version(spark, table) == ahead
    newer = versions.new_version(spark, table)
    spark.range(2).write.parquet(newer)
    assert versions.latest_version(spark, table) == newer
