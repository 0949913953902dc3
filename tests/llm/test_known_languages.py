"""What languages are learned from.  All texts are made up for the tests."""

import random

from pyspark.sql import functions as F

from feedmatch.llm.language import fit_languages
from tests.llm.test_scores import speech


def test_copies_of_a_text_take_one_place_and_no_other_languages(spark):
    dice = random.Random(5)
    texts = sorted({speech(dice, lang, 6): lang for lang in ("aa", "bb") for _ in range(12)}.items())
    known = spark.createDataFrame(texts, "text string, lang string")
    first = known.where("lang = 'aa'").orderBy(F.xxhash64("text")).first()
    copies = spark.range(500).select(F.lit(first.text).alias("text"), F.lit("aa").alias("lang"))
    alone, crowded = fit_languages(known, 20).contents, fit_languages(known.union(copies), 20).contents
    assert set(crowded) == {"aa", "bb"}
    assert crowded == alone


def test_words_after_a_long_common_header_are_learned(spark):
    header = "terms of use " * 100
    known = spark.createDataFrame([(header + "zebra", "aa"), (header + "quagga", "bb")], "text string, lang string")
    contents = fit_languages(known).contents
    assert b" zebra " in contents["aa"] and b" quagga " in contents["bb"]
