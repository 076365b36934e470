"""Tests for document quality metrics and rule-based filtering without Python UDFs."""

from __future__ import annotations

from carelake.llm import queries
from carelake.llm.quality_rules import QualityRule, evaluate_quality, quality_verdict
from tests.llm.corpus import run_sql_definition, make_dataframe, generate_text, stored
from tests.support import assert_same_table, executed_plan, records, rows, supplied


def test_metrics_and_verdicts_match_sql_definition(spark, corpus):
    assert_same_table(
        queries.document_quality(spark, corpus),
        run_sql_definition("document_quality", corpus),
    )


def test_words_in_overlapping_repeated_ngrams_count_once(spark):
    cases = {
        "a b": 0,
        "a a a": 0,
        "a a a a": 4,
        "a b c x a\tb\nc": 6,
        "a b c d y a b c d z": 8,
    }
    cases |= {"ab c d a bc d": 0, "a b c A b c": 0}
    quality_df = evaluate_quality(make_dataframe(spark, list(enumerate(cases))))
    assert rows(quality_df.select("doc_id", "n_repeat_words")) == list(
        enumerate(cases.values())
    )


def test_each_rule_flags_only_its_target_defect(spark):
    # Synthetic texts, each corrupted to fail exactly one rule.
    words = generate_text(1, 120).split()
    lines = [" ".join(words[start : start + 10]) for start in range(0, 120, 10)]
    bad_texts = {
        "length": " ".join(words[:49]),
        "word_length": " ".join(word * 3 if len(word) > 3 else word for word in words),
        "symbols": " ".join(f"{word}#" if len(word) > 3 else word for word in words),
        "capitals": " ".join(words).upper(),
        "words_without_letters": " ".join([*words, *map(str, range(1000, 1040))]),
        "stop_words": " ".join(word for word in words if len(word) > 3),
        "repeated_words": " ".join(words * 2),
        "repeated_lines": "\n".join([*lines, *["menu"] * 15]),
        "bullet_lines": "\n".join(f" • {line}" for line in lines),
        "ellipsis_lines": "\r\n".join(f"{line}..." for line in lines),
    }
    quality_df = evaluate_quality(
        make_dataframe(spark, list(enumerate([*bad_texts.values(), "\n".join(lines)])))
    )
    failed_rules = dict(rows(quality_df.select("doc_id", "failed_rules")))
    assert failed_rules == dict(enumerate([*([name] for name in bad_texts), []]))


def test_verdicts_match_labels_for_documents_meeting_min_length(spark):
    labels = dict(stored(supplied("sf0.01"), "labels", "doc_id", "quality"))
    results = records(
        queries.document_quality(spark, supplied("sf0.01")).filter("n_words >= 50")
    )
    matches = [
        row["kept"] == labels[row["doc_id"]]
        for row in results
        if row["doc_id"] in labels
    ]
    assert len(matches) > 300 and sum(matches) > 0.99 * len(matches)


def test_rules_and_stop_words_are_configurable(spark):
    docs = make_dataframe(spark, [(1, "il gatto"), (2, "the cat"), (3, None)])
    quality_df = evaluate_quality(
        docs, [QualityRule("italian", "n_stop_words", "n_words", least=0.5)], ["il"]
    )
    assert rows(quality_df.select("doc_id", "kept")) == [
        (1, True),
        (2, False),
        (3, True),
    ]
    assert evaluate_quality(docs, []).filter("kept").count() == 3


def test_plan_tokenizes_once_without_python_udfs_or_shuffle(spark, supplied_dir):
    docs = spark.read.parquet(f"{supplied_dir}/documents.parquet")
    for filtered_df in (
        evaluate_quality(docs).filter("kept"),
        docs.filter(quality_verdict("text")["kept"]),
    ):
        plan = executed_plan(filtered_df).partition("FileScan")[0]
        assert plan.count(r"\S+") == 1
        assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
