"""Five-stage pipeline that turns raw documents into packed training windows.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input columns, regardless of their names. Every stage accepts an empty
table, and texts are never truncated.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from carelake.llm import queries
from carelake.llm.language_id import LanguageModel
from carelake.llm.near_duplicates import drop_near_duplicates
from carelake.llm.packing import pack_documents
from carelake.llm.pseudonyms import pseudonymise_text
from carelake.llm.quality_rules import quality_verdict
from carelake.session import configure, materialize

log = logging.getLogger(__name__)

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written mostly in one of the languages learned from the `lang` labels.

    Null texts and texts without letters are dropped. If no document is labelled, all other rows
    are kept. A document's own label, null or not, is ignored at prediction time.
    """
    configure(spark)
    model = LanguageModel.fit(docs)
    if not model.languages:
        log.warning("no document has a language label, so no language is rejected")
        return docs.filter(col("text").rlike(r"\p{L}"))
    return docs.filter(model.identify("text")["score"] >= MIN_LANGUAGE_SCORE)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass all quality rules. Null and empty texts are rejected as too short."""
    configure(spark)
    return docs.filter(quality_verdict("text")["kept"])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id per near-duplicate cluster.

    Rows with a null text or id never match and are kept, as are dissimilar texts that share an id.
    """
    configure(spark)
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII in each text with pseudonyms, preserving text lengths and nulls."""
    key = queries.get_pseudonym_key(configure(spark))
    return docs.withColumn("text", pseudonymise_text(col("text"), key)["text"])


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's tokens into segments that fill context windows. Null texts count as empty."""
    configure(spark)
    tokenizer_path = queries.get_tokenizer_path(queries.BYTE_BPE_FILE)
    return queries.with_checksums(
        pack_documents(docs, tokenizer_path, queries.CONTEXT_TOKENS)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_of_each),
    ("pii", replace_personal_data),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
