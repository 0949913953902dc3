"""Aggregates around a moment against a join of all times with all times."""

import datetime
import random

from pyspark.sql import functions as F

from feedmatch.functions.money import day_gap
from feedmatch.operators.sliding import aggregate_nearby
from tests.frames import rows_of_spark, same_multiset


def test_running_minimums_equal_a_join_of_all_times(spark):
    dice = random.Random(4)
    start = datetime.datetime(1969, 12, 20)
    moment = lambda: start + datetime.timedelta(hours=12 * dice.randrange(80), microseconds=dice.choice([0, 0, 1, -1]))
    asked = spark.createDataFrame([(dice.choice("ab"), moment()) for _ in range(150)], "k string, at timestamp_ntz").distinct()
    given = spark.createDataFrame([(dice.choice("ab"), moment(), dice.randrange(10**6)) for _ in range(90)], "k string, at timestamp_ntz, v long")
    days = [0, 2, 5]
    found = aggregate_nearby(asked, given, ["k"], days, {"v": F.min}).select("k", "at", "days", "v")
    pairs = asked.alias("a").join(given.alias("g"), "k").select("k", "a.at", "v", day_gap(F.col("a.at"), F.col("g.at")).alias("gap"))
    expected = pairs.withColumn("days", F.explode(F.array(*map(F.lit, days)))).where("gap <= days").groupBy("k", "at", "days").agg(F.min("v").alias("v"))
    assert same_multiset(rows_of_spark(found), rows_of_spark(expected))
