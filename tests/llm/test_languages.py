"""Language identification against a plain version, and what its filter keeps."""

import math
from collections import Counter

import pytest

from dealboard.llm import language_id

ENGLISH = "The house stands on the hill, and the people who live there walk down to the market in the morning."
GERMAN = "Das Haus steht auf dem Berg, und die Leute, die dort wohnen, gehen am Morgen hinunter auf den Markt."
FINNISH = "Talo seisoo mäellä, ja siellä asuvat ihmiset kävelevät aamulla alas torille ostamaan kalaa ja leipää."
OTHERS = [
    "People walk down the hill to the house.",
    "Die Leute gehen hinunter auf den Berg.",
    "MARKET in the MORNING",
    "wohnen",
    "x",
]


def grams(text):
    """Pairs and triples of letters, blanks for all else, but none that hold no letter."""
    letters = "".join(c.lower() if c.isalpha() else " " for c in f"  {text} ")
    found = [letters[i - n + 1 : i + 1] for i in range(2, len(letters)) for n in (2, 3)]
    return [(len(g), g) for g in found if g.strip()]


def plain_probabilities(learned, text, buckets=1 << 15, smoothing=0.1):
    logs = {}
    for lang, texts in learned.items():
        counts = Counter(g for t in texts for g in grams(t))
        total = counts.total() + smoothing * buckets
        logs[lang] = math.log(len(texts)) + sum(math.log((counts[g] + smoothing) / total) for g in grams(text))
    top = max(logs.values())
    total = sum(math.exp(v - top) for v in logs.values())
    return {lang: math.exp(v - top) / total for lang, v in logs.items()}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(1, ENGLISH, "en"), (2, GERMAN, "de"), (3, GERMAN, "de"), (4, None, "en"), (5, FINNISH, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_predictions_match_a_plain_version(labelled):
    model = language_id.train(labelled)
    names, scores = language_id.predict_batch(model, OTHERS)
    for text, name, score in zip(OTHERS, names, scores):
        expected = plain_probabilities({"en": [ENGLISH, ""], "de": [GERMAN, GERMAN]}, text)
        assert name == max(expected, key=expected.get)
        assert score == pytest.approx(expected[name], abs=0.02)


def test_filter_drops_languages_that_were_not_learned(spark, labelled):
    rows = [(10, ENGLISH * 200, "en"), (11, GERMAN * 200, "de")]
    rows += [(20 + n, text, None) for n, text in enumerate([ENGLISH, FINNISH * 50, None, "", "12 ?"])]
    docs = labelled.union(spark.createDataFrame(rows, labelled.schema))
    assert {r.doc_id for r in language_id.keep_identified(docs).collect()} == {1, 2, 3, 10, 11, 20}


def test_filter_keeps_texts_while_little_is_learned(labelled):
    assert {r.doc_id for r in language_id.keep_identified(labelled).collect()} == {1, 2, 3, 5}


def test_copies_of_a_text_do_not_exceed_the_sample(spark):
    copies = spark.range(4000).selectExpr("id AS doc_id", "'aa' AS text", "'en' AS lang")
    drawn = language_id.train(copies, docs_per_language=400, smoothing=1.0)
    # Each copy adds five n-grams, so the rarest possible one shows how many copies were counted.
    total = 1 / math.exp(drawn.log_prob[1:].min()) - (1 << drawn.bits)
    assert 300 < total / 5 < 500
