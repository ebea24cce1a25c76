"""Rows that share a place in a file, work tables and session settings."""

import os

from pyspark.sql import functions as F

from tillroll.llm.exact_dedup import without_duplicates
from tillroll.llm.near_duplicates import without_near_duplicates
from tillroll.llm.tables import prepare_tasks, successive_tables


def test_rows_made_from_one_stored_row_are_told_apart(spark, tmp_path):
    spark.createDataFrame([("same words here",), ("other words stand here",)], "text string").write.parquet(f"{tmp_path}/docs")
    twice = spark.read.parquet(f"{tmp_path}/docs").select(F.explode(F.array(F.lit(1), F.lit(2))).alias("doc_id"), "text")
    for keep in (without_duplicates, without_near_duplicates):
        assert sorted(r.text for r in keep(twice).collect()) == ["other words stand here", "same words here"]


def test_a_table_lasts_until_the_next_is_written(spark):
    with successive_tables(spark, "test") as keep:
        one = keep(spark.range(3))
        two = keep(one.selectExpr("id + 1 AS id"))
        first, second = (df.inputFiles()[0].removeprefix("file://") for df in (one, two))
        assert (os.path.exists(first), os.path.exists(second)) == (False, True)
        assert sorted(r.id for r in two.collect()) == [1, 2, 3]
    assert not os.path.exists(second)


def test_a_batch_size_that_the_session_sets_is_kept(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "1m")
    prepare_tasks(session)
    assert session.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "1m"
