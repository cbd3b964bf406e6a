"""Test language ID scores against a reference backoff model, and accuracy on held-out documents."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from statistics import fmean

import pytest
import regex

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, supplied
from tests.support import assert_rows, data_dir, sort_rows
from wreckoner.llm import language_id
from wreckoner.llm.queries import predicted_languages

TRAINING_TEXTS = {
    "en": "the singing king was thinking of the weather and the other thing with the ring",
    "de": "der König und die Zeitung schreiben über der Wohnung ring",
}


def ngrams(word, length):
    padded = f" {word} " if length > 1 else word
    return [padded[i : i + length] for i in range(len(padded) - length + 1)]


def build_reference_scorer():
    levels = []
    for featurize in [
        lambda word: [word],
        *(lambda word, n=n: ngrams(word, n) for n in (4, 3, 2, 1)),
    ]:
        texts = (text.lower().split() for text in TRAINING_TEXTS.values())
        counts = [
            Counter(feature for word in text for feature in featurize(word))
            for text in texts
        ]
        levels.append(
            (
                featurize,
                [
                    {f: n / counter.total() for f, n in counter.items()}
                    for counter in counts
                ],
            )
        )
    max_word_count = len(TRAINING_TEXTS["en"].split())
    max_ngram_count = sum(len(ngrams(word, 2)) for word in TRAINING_TEXTS["en"].split())

    def score_word(word):
        for level, (featurize, lang_probs) in enumerate(levels):
            unseen_prob = 0.1 / (max_ngram_count if level else max_word_count)
            known_features = [
                f for f in featurize(word) if any(f in probs for probs in lang_probs)
            ]
            if known_features:
                return [
                    fmean(
                        math.log(probs.get(f, unseen_prob) / unseen_prob)
                        for f in known_features
                    )
                    for probs in lang_probs
                ]
        return [0, 0]

    def predict(text):
        words = regex.findall(r"\p{L}+", (text or "").lower())
        if not words:
            return "und", 0.0
        en_score, de_score = map(sum, zip(*map(score_word, words)))
        margin = abs(en_score - de_score) / math.sqrt(len(words))
        return "de" if de_score > en_score else "en", 1 / (1 + math.exp(-margin))

    return predict


@pytest.fixture(scope="module")
def model(spark):
    rows = enumerate([*TRAINING_TEXTS.values(), "unlabelled text", None, "123"])
    return language_id.train(
        documents(spark, rows, lang=[*TRAINING_TEXTS, None, "fr", "es"])
    )


@pytest.mark.parametrize("broadcast_points", [4, 1_000])
def test_scores_match_reference_for_any_broadcast_size(
    spark, as_if_large, model, broadcast_points
):
    texts = [
        "THE Weather",
        "ring",
        "Rechnung",
        "bringing bringing",
        "xöx",
        "zq",
        "漢字",
        "12 + 3!",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_DOCUMENTS]
    predictions = language_id.predict_languages(
        documents(spark, rows), model, broadcast_points
    )
    predictions = sort_rows(
        predictions.sort("score").select("doc_id", "lang_pred", "score").collect()
    )
    predict = build_reference_scorer()
    expected = [(doc_id, *predict(text)) for doc_id, text in rows]
    expected = sort_rows(sorted(expected, key=lambda row: row[2]))
    assert [row[:2] for row in predictions] == [row[:2] for row in expected]
    assert [row[2] for row in predictions] == pytest.approx(
        [row[2] for row in expected], abs=1e-3
    )
    assert [row[1] for row in predictions if row[0] in (2, 3, 4, 6, 7)] == [
        "de",
        "en",
        "de",
        "en",
        "und",
    ]


def test_filter_drops_unknown_languages(spark, model):
    docs = documents(spark, enumerate(["the king", "die Zeitung", "漢字", "42", None]))
    assert_rows(
        language_id.filter_by_language_score(docs, model).select("doc_id"), [(0,), (1,)]
    )


def test_accuracy_on_held_out_documents(spark):
    labels = {row["doc_id"]: row["lang"] for row in supplied("documents")}
    predictions = predicted_languages(spark, data_dir("sf0.01")).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_empty_training_set(spark):
    empty_docs = documents(spark, [], lang=[])
    empty_model = language_id.train(empty_docs)
    docs = documents(spark, [(1, "words"), (2, "42")])
    assert {
        row[2:4] for row in language_id.predict_languages(docs, empty_model).collect()
    } == {("und", 0.0)}
    assert [
        row.doc_id
        for row in language_id.filter_by_language_score(docs, empty_model).collect()
    ] == [1]
    assert language_id.predict_languages(empty_docs, empty_model).count() == 0
