"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from carelake.llm import queries
from carelake.sql_definitions import load_sql

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)
PAGES_SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.string()})

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    block bucket buckets class_id count digest features found held_out host ids kept key kinds label
    length lot n_tokens n_words node offset path query_block queue rank row rule score size start
    term text_key ticket tokens value verdict words
""".split()

SYLLABLES = {
    "en": ["th", "ing", "er", "wh", "ly", "st", "ea", "nd", "ou", "ble"],
    "de": ["sch", "keit", "ung", "pf", "ä", "ver", "tz", "ge", "ö", "lich"],
    "es": ["ción", "ñ", "ado", "os", "rr", "ja", "í", "mente", "ue", "co"],
}
FUNCTION_WORDS = {
    "en": ["the", "of", "and"],
    "de": ["der", "und", "mit"],
    "es": ["el", "los", "y"],
}

# Fragments that trigger edge cases at token boundaries.
FRAGMENTS = [
    *[
        " ",
        "  ",
        " " * 9,
        "\n",
        "\r\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        "\N{EM SPACE}",
        "\x00",
    ],
    *[
        "a",
        "the",
        "aaaa",
        "s",
        "é",
        "e\N{COMBINING ACUTE ACCENT}",
        "ß",
        "中",
        "😀",
        "1",
        "23",
        "½",
    ],
    *[
        "'",
        "'s",
        "'re",
        "'ll",
        "!",
        ".",
        "<|",
        "<|endoftext|>",
        "<s>",
        "▁",
        chr(0xFFFF),
    ],
]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
)


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate a text of pseudo-words in `lang`, mixed with some real function words."""
    rng = random.Random(f"{lang} {seed}")
    return " ".join(
        (
            rng.choice(FUNCTION_WORDS[lang])
            if rng.random() < 0.25
            else "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        )
        for _ in range(num_words)
    )


def edge_case_documents() -> list[tuple]:
    """Return typical rows plus nulls in each column, blank and long texts, ties and duplicates."""
    typical_rows = [
        (doc_id, generate_text(doc_id, 60 + doc_id, lang), lang, f"source {doc_id % 3}")
        for doc_id, lang in enumerate(list(SYLLABLES) * 10)
    ]
    return [
        *typical_rows,
        typical_rows[0],
        (100, typical_rows[1][1], "de", "source 0"),
        (101, None, "en", "source 0"),
        (102, None, None, None),
        (103, "", "en", ""),
        (104, "", None, "source 1"),
        (105, " \t\r\n\x0b\x0c ", "es", "source 1"),
        (106, "12 + 34 = 46!", "en", "source 2"),
        (107, generate_text(107, 80), None, None),
        (
            108,
            " It's  <|endoftext|>\xa0中文 😀\n\nÉTÉ Été\n\nÉTÉ Été\n- a...\x00 ",
            "de",
            "source 2",
        ),
        (109, generate_text(109, 300_000), "en", "source 0"),
        (110, "x" * 20_000, None, "source 1"),
        (111, "go on " * 40 + "and go on #1 <b>", "en", "source 1"),
        (None, generate_text(112, 70), "en", "source 2"),
        (None, generate_text(113, 70, "es"), "es", None),
    ]


def table(rows: list[tuple], schema: pa.Schema = DOCUMENTS_SCHEMA) -> pa.Table:
    """Build an Arrow table with an extra column per conflicting name. Short rows are null-padded."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    for name in CONFLICTING_COLUMN_NAMES:
        arrow_table = arrow_table.append_column(
            name, pa.array(["clash"] * len(rows), pa.string())
        )
    return arrow_table


def make_dataframe(
    spark: SparkSession, rows: list[tuple], schema: pa.Schema = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Return the result of `table` as a DataFrame with multiple partitions."""
    return spark.createDataFrame(table(rows, schema)).repartition(3)


def write_corpus(output_dir: Path, documents=(), embeddings=(), pages=()) -> str:
    """Write the corpus tables as Parquet files and return the directory path."""
    pq.write_table(table(documents), output_dir / "documents.parquet")
    pq.write_table(
        table(embeddings, EMBEDDINGS_SCHEMA), output_dir / "embeddings.parquet"
    )
    pq.write_table(table(pages, PAGES_SCHEMA), output_dir / "pages.parquet")
    return str(output_dir)


def stored(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table in `data_dir` as row tuples."""
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*[arrow_table[column].to_pylist() for column in columns]))


def run_sql_definition(query_name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition in DuckDB against the corpus in `data_dir`."""
    with duckdb.connect() as connection:
        for view in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{view}.parquet").create_view(view)
        return connection.sql(load_sql(query_name)).to_arrow_table()


def byte_bpe_path() -> str:
    return queries.get_tokenizer_path(queries.BYTE_BPE_FILE)


@cache
def _load_byte_bpe_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(byte_bpe_path())


@cache
def library_ids(text: str | None) -> list[int]:
    """Return the reference token ids for `text` from the `tokenizers` library."""
    return _load_byte_bpe_tokenizer().encode(text or "", add_special_tokens=False).ids
