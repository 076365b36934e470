"""Tests that each pipeline stage is applied and the remaining documents are packed in full."""

from __future__ import annotations

import corpus_pipeline
import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    byte_bpe_path,
    make_dataframe,
    edge_case_documents,
    generate_text,
    table,
    write_corpus,
)
from tests.llm.test_packing import assert_packed
from tests.support import assert_same_table, records, rows

STAGES = dict(corpus_pipeline.STAGES)

# Ids of the edge-case documents that each stage drops when run in isolation.
DROPPED_IDS_BY_STAGE = {
    "language_id": {101, 102, 103, 104, 105, 106},
    "quality_rules": {101, 102, 103, 104, 105, 106, 108, 110, 111},
    "near_dedup": {100, 104},
    "pii": set(),
}


@pytest.mark.parametrize("name", DROPPED_IDS_BY_STAGE)
def test_stage_keeps_expected_rows_intact_and_handles_empty_input(
    spark, name, odd_corpus
):
    docs = edge_case_documents()
    expected = [row for row in docs if row[0] not in DROPPED_IDS_BY_STAGE[name]]
    expected = list(dict.fromkeys(expected)) if name == "near_dedup" else expected
    assert_same_table(
        STAGES[name](spark, make_dataframe(spark, docs), odd_corpus), table(expected)
    )
    assert_same_table(
        STAGES[name](spark, make_dataframe(spark, []), odd_corpus), table([])
    )


def test_language_filter_without_labels_drops_only_texts_without_letters(
    spark, odd_corpus
):
    docs = [(1, generate_text(1, 60)), (2, "1 + 2"), (3, None)]
    assert_same_table(
        STAGES["language_id"](spark, make_dataframe(spark, docs), odd_corpus),
        table(docs[:1]),
    )


def test_packing_stage_handles_edge_case_rows(spark, odd_corpus):
    segments_df = STAGES["packing"](
        spark, make_dataframe(spark, edge_case_documents()), odd_corpus
    )
    assert_packed(records(segments_df), [row[:2] for row in edge_case_documents()])


def test_pipeline_packs_only_clean_documents_and_pseudonymises_pii(spark, tmp_path):
    # The email address, card number and low-quality texts are synthetic.
    pii_text = "write to ana.7@example.org or pay with 4111111111111111"
    clean_docs = [
        (n, generate_text(n, 150, lang), lang, lang)
        for n, lang in enumerate(["en", "de", "es"] * 8)
    ]
    dirty_docs = [
        (
            50,
            " ".join(generate_text(50, 60, lang) for lang in ("en", "de", "es")),
            None,
            "en",
        ),
        (51, generate_text(51, 150).replace(" ", "### "), "en", "en"),
        (52, f"{clean_docs[0][1]} and so on", "en", "de"),
        (53, clean_docs[1][1], "de", "es"),
        (54, f"{generate_text(54, 150)} {pii_text}", "en", "en"),
        (55, f"{generate_text(55, 150)} {pii_text}", "en", None),
    ]
    segments_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, clean_docs + dirty_docs)
    )

    ids_by_doc = {}
    for doc_id, _, id_bytes in sorted(
        rows(segments_df.select("doc_id", "start", "ids"))
    ):
        ids_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(id_bytes, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(byte_bpe_path())
    texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    }
    suffix_a, suffix_b = (texts.pop(doc_id)[-len(pii_text) :] for doc_id in (54, 55))
    assert texts == {doc_id: text for doc_id, text, *_ in clean_docs}
    assert suffix_a == suffix_b and suffix_a.startswith("write to")
    assert "ana.7" not in suffix_a and "4111111111111111" not in suffix_a


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
