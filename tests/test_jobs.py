"""What the jobs write and how they behave when run again."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from cuvee.operators.keys import dense_row_key, running_total
from cuvee.plans import monitoring
from cuvee.sources import keyed_table
from cuvee.sources.uploads import parse_uploads


def test_keys_have_no_gaps_with_further_columns(spark):
    n = 250_000
    rows = spark.range(n).select((F.hash("id") % 5000).alias("a"), F.col("id").alias("b"), F.rand(1).alias("more"), F.lit("x").alias("note"))
    keyed = dense_row_key(rows, ["a"], num_partitions=16)
    assert keyed.agg(F.min("key"), F.max("key"), F.count_distinct("key")).collect()[0] == (0, n - 1, n)


def test_running_totals(spark):
    rows = [(i * 37 % 101, i) for i in range(101)]
    got = {r["a"]: r["before"] for r in running_total(spark.createDataFrame(rows, "a int, size long"), ["a"], "size", "before").collect()}
    assert got == {a: sum(s for b, s in rows if b < a) for a, _ in rows}


def test_a_number_too_large_for_its_type_is_malformed(spark):
    # Made-up upload with a 20-digit grade.
    line = "red,1,1,1,1,1,1,1,1,1,1,1,"
    body = f"header\n{line}5\n{line}12345678901234567890\n"
    got = parse_uploads(spark.createDataFrame([(1, body)], "upload_id long, body string")).orderBy("line_no").collect()
    assert [(r["quality"], r["malformed"]) for r in got] == [(5, False), (None, True)]


def test_all_conflicting_keys_are_written(spark):
    rows = [(i, day, v) for i in range(30) for day, v in ((1, 0), (2, 1), (2, 2))]
    with pytest.raises(keyed_table.KeyConflict, match="30 key") as error:
        keyed_table.current_rows(spark.createDataFrame(rows, "id long, day int, v int"), ["id"], "day")
    path = str(error.value).split(" in ")[1].split(": ")[0]
    assert spark.read.parquet(path).count() == 30


def test_monitor_table_is_written(spark, sf0001):
    returned = monitoring.monitor_report(spark, sf0001).collect()
    assert returned and sorted(returned) == sorted(spark.read.parquet(monitoring.monitor_table(spark, sf0001)).collect())
