"""Queries that run each operator on a full table in a data directory, with production settings."""

from __future__ import annotations

import logging
import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lit, rint, size, transform

from carelake import filesystem
from carelake.lake import table_path
from carelake.llm.expressions import in_fold
from carelake.llm.language_id import LanguageModel, identify_languages
from carelake.llm.near_duplicates import find_duplicate_clusters
from carelake.llm.ngram_model import NgramModel
from carelake.llm.packing import pack_documents
from carelake.llm.piece_codec import PieceCodec
from carelake.llm.pseudonyms import pseudonymise
from carelake.llm.quality_rules import evaluate_quality
from carelake.llm.token_counts import count_tokens
from carelake.llm.top_k import top_k_search
from carelake.llm.url_filter import ALLOW, BLOCK, UrlModel, apply_rules, filter_urls
from carelake.session import configure

log = logging.getLogger(__name__)

CONTEXT_TOKENS = 1024
BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}

# Spark config that holds the pseudonymisation key, and the non-secret fallback used when unset.
PSEUDONYM_KEY_CONF = "spark.carelake.pseudonymSecret"
_DEMO_KEY = "demonstration"

_MIN_BYTES_PER_CORE = 4 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning it if it is too small to give every core an input split."""
    path = table_path(data_dir, name)
    n_cores = spark.sparkContext.defaultParallelism
    df = configure(spark).read.parquet(path)
    is_small = filesystem.size_bytes(spark, path) < n_cores * _MIN_BYTES_PER_CORE
    return df.repartition(n_cores, df.columns[0]) if is_small else df


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{filename}"


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymisation key, or warn and fall back to the demo key."""
    if key := spark.conf.get(PSEUDONYM_KEY_CONF, None):
        return key
    log.warning("%s is not set, so anyone can undo the pseudonyms", PSEUDONYM_KEY_CONF)
    return _DEMO_KEY


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with format-preserving pseudonyms."""
    return pseudonymise(
        read_table(spark, data_dir, "documents"), get_pseudonym_key(spark)
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: Mapping[str, str] = URL_RULES
) -> DataFrame:
    """Allow or block each page. URLs labelled by the rules are the tree model's training data."""
    pages = read_table(spark, data_dir, "pages")
    return filter_urls(pages, rules, UrlModel.fit(apply_rules(pages, rules)))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the representative to keep."""
    clusters = find_duplicate_clusters(read_table(spark, data_dir, "documents"))
    return clusters.withColumn("kept", col("doc_id").eqNullSafe(col("class_id")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and results. `base_failed` flags short or repetitive documents."""
    base_failed = (col("n_words") < 50) | (2 * col("n_repeat_words") > col("n_words"))
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (col("kept") & ~base_failed).alias("kept"),
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether the text round-trips."""
    codec = PieceCodec(spark, get_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir))
    return codec.encode_documents(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Quantise embeddings to steps of 1/64 and find every 20th one's top `k` by inner product."""

    def quantise(component: Column) -> Column:
        # Unlike `floor`, this preserves NaN and infinity.
        scaled = component.cast("double") * 64
        return rint(scaled) - (rint(scaled) > scaled).cast("double")

    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", transform("embedding", quantise).alias("embedding")
    )
    neighbours = top_k_search(vectors.filter(col("vec_id") % 20 == 0), vectors, k)
    return neighbours.withColumn("score", col("score").try_cast("long"))


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context length."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(docs, get_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir))
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_pre_tokens")


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Add a CRC-32 of each packed chunk's token ids so that a data loader can verify them."""
    doc_columns = [
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
    ]
    return chunks.select(*doc_columns, "sequence_id", "offset", "source", "ids")


def packing_manifest(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in packed sequences that all match the corpus mix."""
    docs = read_table(spark, data_dir, "documents")
    chunks = pack_documents(
        docs, get_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir), CONTEXT_TOKENS
    )
    return with_checksums(chunks).drop("ids")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with an n-gram model trained on 80% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1)
    model = NgramModel.fit(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language with a model trained on 80% of the labelled corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0)
    return identify_languages(docs, LanguageModel.fit(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        col("lang").alias("lang_pred"),
        "score",
        size("mixture").alias("n_languages"),
    )
