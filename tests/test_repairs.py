"""Day gaps, reading rules, long chains and lossless files.  All rows are made up for the tests."""

import datetime

from pyspark.sql import functions as F

from feedmatch.functions import money, parsing
from feedmatch.operators.graph import components
from feedmatch.sources.sinks import read_csv, write_csv


def test_day_gap_is_the_same_in_every_time_zone(spark):
    days = spark.createDataFrame([("2025-04-25", "2025-04-28")], "a string, b string").select(*[F.col(x).cast("timestamp_ntz") for x in "ab"])
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "Africa/Cairo"):
            spark.conf.set("spark.sql.session.timeZone", other)
            found = days.select(money.day_gap(F.col("a"), F.col("b")), money.signed_day_lag(F.col("b"), F.col("a")), money.epoch_micros(F.col("a"))).first()
            assert tuple(found) == (3, -3, 1_745_539_200_000_000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_microseconds_late_in_an_hour(spark):
    at = spark.sql("select timestamp_ntz'1970-01-02 23:59:59.000001' as at")
    assert at.select(money.epoch_micros(F.col("at"))).first()[0] == 2 * 86_400_000_000 - 999_999


def test_values_before_a_line_break_are_unreadable(spark):
    rows = spark.createDataFrame([("2025-05-01\n", "1e20")], "day string, amount string")
    day, amount = rows.select(parsing.timestamp_ntz(F.col("day")), parsing.amount_decimal(F.col("amount"))).first()
    assert day is None
    assert int(amount) == 10**20


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(300).select(F.format_string("n%04d", "id").alias("src"), F.format_string("n%04d", F.col("id") + 1).alias("dst"))
    nodes = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id")))
    assert {x.cluster_id for x in components(nodes, edges).collect()} == {"n0000"}


def test_csv_reads_back_as_written(spark, tmp_path):
    rows = [(' "x", y ', "two\nlines", datetime.datetime(2025, 5, 1, 1, 2, 3, 456789)), ("z", None, None), ("\\", "a\\\"b", None)]
    frame = spark.createDataFrame(rows, "a string, b string, at timestamp_ntz")
    write_csv(frame, str(tmp_path / "out"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "out"), frame.schema).collect()), key=repr) == sorted(rows, key=repr)
