"""Tests for language identification on held-out texts and language proportions in mixed texts."""

from __future__ import annotations

import zlib

import pytest

from carelake.llm import queries
from carelake.llm.language_id import UNDETERMINED, LanguageModel, identify_languages
from tests.llm.corpus import (
    SYLLABLES,
    make_dataframe,
    generate_text,
    stored,
    write_corpus,
)
from tests.support import assert_same_rows, assert_same_table, records, rows, supplied


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(b"%d" % doc_id) % 5 == 0


def labelled_documents() -> list[tuple]:
    return [
        (n, generate_text(n, 200, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 20)
    ]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    return LanguageModel.fit(make_dataframe(spark, labelled_documents()))


def predict_language_mixtures(spark, model, texts, **options) -> list[dict]:
    predictions = records(
        identify_languages(
            make_dataframe(spark, list(enumerate(texts))), model, **options
        )
    )
    return [
        {component["lang"]: component["share"] for component in row["mixture"]}
        for row in predictions
    ]


def test_predicts_known_language_unless_text_has_no_letters(spark, corpus):
    docs = stored(corpus, "documents", "doc_id", "text", "lang")
    result_df = queries.document_languages(spark, corpus)
    expected = [
        (doc_id, is_held_out(doc_id), any(map(str.isalpha, text or "")))
        for doc_id, text, _ in docs
    ]
    assert_same_rows(
        result_df.select("doc_id", "held_out", result_df.lang_pred != UNDETERMINED),
        expected,
    )
    for row in records(result_df):
        assert row["lang_pred"] in {UNDETERMINED} | {lang for *_, lang in docs if lang}
        assert 0 < row["score"] <= 1 if row["n_languages"] else row["score"] == 0


def test_held_out_predictions_match_labels(spark):
    labels = dict(stored(supplied("sf0.01"), "documents", "doc_id", "lang"))
    held_out_df = queries.document_languages(spark, supplied("sf0.01")).filter(
        "held_out"
    )
    correct = [
        labels[doc_id] == lang
        for doc_id, lang in rows(held_out_df["doc_id", "lang_pred"])
    ]
    assert len(correct) > 150 and sum(correct) >= 0.98 * len(correct)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    relabelled = [
        (doc_id, text, "xx" if is_held_out(doc_id) else lang)
        for doc_id, text, lang in labelled_documents()
    ]
    corpus_dirs = [
        write_corpus(tmp_path_factory.mktemp("labels"), docs)
        for docs in (labelled_documents(), relabelled)
    ]
    assert_same_table(
        *[queries.document_languages(spark, corpus_dir) for corpus_dir in corpus_dirs]
    )


def test_recovers_language_proportions_of_mixed_texts(spark, model):
    mixtures = [{"en": 1}, {"en": 0.7, "de": 0.3}, {"es": 0.9, "en": 0.1}]
    mixtures += [{"de": 0.5, "es": 0.3, "en": 0.2}]
    texts = [
        " ".join(
            generate_text(99, round(300 * share), lang)
            for lang, share in mixture.items()
        )
        for mixture in mixtures
    ]
    assert predict_language_mixtures(spark, model, texts) == [
        pytest.approx(mixture, abs=0.02) for mixture in mixtures
    ]


def test_penalty_prevents_single_foreign_word_from_adding_language(spark, model):
    texts = [generate_text(99, 300) + " schöpfung"]
    assert predict_language_mixtures(spark, model, texts) == [{"en": 1}]
    assert predict_language_mixtures(spark, model, texts, penalty=0.1)[0].keys() == {
        "en",
        "de",
    }


def test_start_and_end_of_long_text_are_weighted_equally(spark, model):
    texts = [generate_text(1, 100_000) + " " + generate_text(1, 300_000, "es")]
    assert predict_language_mixtures(spark, model, texts) == [
        pytest.approx({"en": 0.25, "es": 0.75}, abs=0.01)
    ]


def test_ties_pick_first_language_and_no_labels_yield_undetermined(spark):
    docs = make_dataframe(spark, [(1, "same words", "b"), (2, "same words", "a")])
    tied_df = identify_languages(docs, LanguageModel.fit(docs)).drop("mixture")
    assert_same_rows(tied_df, [(1, "a", 0.5), (2, "a", 0.5)])
    unlabelled_df = identify_languages(
        docs, LanguageModel.fit(make_dataframe(spark, [(1, "text", None)]))
    )
    assert_same_rows(
        unlabelled_df, [(1, UNDETERMINED, 0.0, []), (2, UNDETERMINED, 0.0, [])]
    )


def test_fit_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 256 languages"):
        LanguageModel.fit(
            make_dataframe(spark, [(n, "text", f"language {n}") for n in range(300)])
        )
