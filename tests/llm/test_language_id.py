"""Accuracy on texts that the models have not seen."""

from __future__ import annotations

import random

from regstats.llm import language_id

# Made-up sentences from common words of four languages.
WORDS = {
    "en": "the of and to in that was with which from have they would there their people house water light going",
    "de": "der die und das nicht mit sich auch werden eine nach durch haben über können wasser häuser licht gehen schön",
    "fr": "le la les des une dans pour qui avec sont être cette leur maison lumière eau aller été très où",
    "es": "el los las una para con que por como más pero sus también casa luz agua años cuando señor donde",
}


def texts(n, seed):
    rng = random.Random(seed)
    langs = [rng.choice(list(WORDS)) for _ in range(n)]
    return [(i, " ".join(rng.choice(WORDS[lang].split()) for _ in range(rng.randint(3, 60))), lang) for i, lang in enumerate(langs)]


def test_held_out_accuracy_and_levels(spark):
    model = language_id.fit(spark.createDataFrame(texts(600, 1), "doc_id long, text string, lang string"))
    assert model.families.classes == ["germanic", "romance"]
    assert [level.classes for level in model.languages] == [["de", "en"], ["es", "fr"]]
    rows = language_id.predict_language(spark.createDataFrame(texts(400, 2), "doc_id long, text string, truth string"), model).collect()
    assert sum(r["truth"] == r["lang_pred"] for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_odd_rows(spark):
    labelled = spark.createDataFrame([*texts(80, 3), (900, None, "en"), (901, "words", None)], "doc_id long, text string, lang string")
    model = language_id.fit(labelled)
    odd = spark.createDataFrame([(1, None, 1.0), (2, "", 1.0), (3, "12 ... !?", 1.0), (3, "THE WATER", 1.0), (4, "日本語", 1.0)], "doc_id long, text string, score double")
    got = [(r["lang_pred"], r["score"]) for r in language_id.predict_language(odd, model).orderBy("doc_id", "text").collect()]
    assert got[:3] == [("und", 0.0)] * 3 and got[3][0] == "en" and got[4][0] in WORDS


def test_without_labels_or_with_one(spark):
    frame = spark.createDataFrame([(1, "some words", "en")], "doc_id long, text string, lang string")
    assert language_id.fit(frame.where("false")) is None
    assert language_id.predict_language(frame, None).first()["lang_pred"] == "und"
    only = language_id.predict_language(frame, language_id.fit(frame)).first()
    assert (only["lang_pred"], only["score"]) == ("en", 1.0)
