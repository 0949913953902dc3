"""Classifiers by their accuracy on rows they have not seen.  All texts are made up for the tests."""

import random

from feedmatch.llm.language import fit_languages, identify_languages
from feedmatch.llm.quality import features, fit_quality, score_quality
from feedmatch.llm.toxicity import fit_toxicity, score_toxicity

SYLLABLES = {"aa": "ka to mi ra su ne ho".split(), "bb": "sch ung ver keit lich ach".split()}
ODD = [None, "", "123 !?", "é"]


def speech(dice: random.Random, lang: str, n: int) -> str:
    return " ".join("".join(dice.choices(SYLLABLES[lang], k=dice.randint(1, 3))) for _ in range(n))


def scored(frame) -> dict:
    return {x.doc_id: x for x in frame.collect()}


def test_languages_of_unseen_texts(spark):
    dice = random.Random(1)
    rows = [(k, speech(dice, lang, dice.randint(4, 200)), lang) for k in range(200) for lang in SYLLABLES]
    known = spark.createDataFrame([(text, lang) for k, text, lang in rows if k < 100] + [(None, "aa"), ("x", None)], "text string, lang string")
    asked = [(k, text) for k, (_, text, _) in enumerate(rows) if k >= 200] + [(1000 + k, x) for k, x in enumerate(ODD)]
    found = scored(identify_languages(spark.createDataFrame(asked, "doc_id long, text string").selectExpr("*", "'clash' as score"), fit_languages(known)))
    right = [found[k].lang_pred == rows[k][2] for k in range(200, 400)]
    assert sum(right) >= 198
    assert [found[1000 + k].lang_pred for k in range(3)] == ["und"] * 3
    assert not any(found[1000 + k].accepted for k in range(3))
    assert all(0 <= x.score <= 1 for x in found.values())


def labelled(spark, rows):
    return spark.createDataFrame([(text, label) for _, text, label in rows] + [(None, 1), ("x", None)], "text string, label int")


def test_toxic_words_are_found_in_unseen_texts(spark):
    dice, insults = random.Random(2), ["blockhead", "numbskull", "nitwit"]
    rows = []
    for k in range(900):
        words, toxic = speech(dice, "aa", dice.randint(20, 300)).split(), int(k % 3 == 0)
        for _ in range(2 * toxic):
            words.insert(dice.randrange(len(words)), dice.choice(insults))
        rows.append((k, " ".join(words), toxic))
    asked = [(k, text) for k, text, _ in rows[600:]] + [(1000 + k, x) for k, x in enumerate(ODD)]
    found = scored(score_toxicity(spark.createDataFrame(asked, "doc_id long, text string"), fit_toxicity(labelled(spark, rows[:600]))))
    assert sum((found[k].score >= 0.5) == toxic for k, _, toxic in rows[600:]) >= 294
    assert all(found[1000 + k].score < 0.5 for k in range(len(ODD)))


def mentions(dice: random.Random, n: int) -> list[tuple[int, str, int]]:
    """Toxic texts insult all the time, in words of one stem a language; some ordinary ones mention an insult once."""
    rows = []
    for k in range(n):
        lang, toxic = ("aa", "bb")[k % 2], int(k % 6 < 2)
        words = speech(dice, lang, dice.randint(60, 200)).split()
        insult = {"aa": "quelb", "bb": "dwompf"}[lang] + speech(dice, lang, 1)
        for _ in range(len(words) // 10 if toxic else dice.randrange(3) == 0):
            words.insert(dice.randrange(len(words)), insult)
        rows.append((k, " ".join(words), toxic))
    return rows


def test_good_texts_outrank_bad_ones(spark):
    dice = random.Random(3)
    rows = [(k, speech(dice, "aa", 100).replace(" ", " | " if k % 4 == 0 else " "), int(k % 4 > 0)) for k in range(400)]
    asked = [(k, text) for k, text, _ in rows[300:]] + [(1000 + k, x) for k, x in enumerate(ODD)]
    found = scored(score_quality(spark.createDataFrame(asked, "doc_id long, text string"), fit_quality(labelled(spark, rows[:300]))))
    assert sum((found[k].score >= 0.3) == good for k, _, good in rows[300:]) >= 98
    assert all(0 <= x.score <= 1 for x in found.values())


def test_every_labelled_text_teaches_quality(spark):
    dice = random.Random(5)
    known = labelled(spark, [(k, speech(dice, "aa", 50) + " |" * (k % 2), 1 - k % 2) for k in range(90)]).dropna()
    model = fit_quality(known, group=20)
    assert sum(features(x.text) @ model.weights < model.threshold for x in known.collect()) == 45


def test_models_without_known_texts_score_everything_alike(spark):
    nothing, docs = spark.createDataFrame([], "text string, label int"), spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    for found in (score_toxicity(docs, fit_toxicity(nothing)), score_quality(docs, fit_quality(nothing))):
        assert len({x.score for x in found.collect()}) == 1
    assert {x.lang_pred for x in identify_languages(docs, fit_languages(nothing.withColumnRenamed("label", "lang"))).collect()} == {"und"}
