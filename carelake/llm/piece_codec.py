"""SentencePiece encoding and decoding of DataFrame columns, without a shuffle."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import when

from carelake.llm.batches import SLICE_BYTES, map_column, map_slices
from carelake.llm.piece_model import PieceModel
from carelake.llm.piece_transducer import PieceTransducer

_SLICE_IDS = SLICE_BYTES // 4


class PieceCodec:
    """Loads a `.model` file and broadcasts its transducer, which scales with vocabulary size."""

    def __init__(self, spark: SparkSession, model_path: str):
        content = spark.read.format("binaryFile").load(model_path).first()["content"]
        model = PieceModel.parse(bytes(content))
        self._transducer = spark.sparkContext.broadcast(PieceTransducer(model))

    def encode(self, text: Column) -> Column:
        """Encode the full text without BOS or EOS. Empty text yields no ids; null stays null."""
        transducer = self._transducer
        ids = map_column(
            text, lambda texts: transducer.value.encode(texts), "array<int>"
        )
        return when(text.isNotNull(), ids)

    def decode(self, ids: Column) -> Column:
        """Decode token ids to text, preserving nulls.

        Control pieces are dropped, null or out-of-vocabulary ids decode as the unknown piece, and
        each invalid UTF-8 byte decodes as U+FFFD. Decoding reverses encoding apart from
        normalisation; in particular, U+2581 becomes a space.
        """
        transducer = self._transducer
        text = map_column(
            ids, lambda batch: transducer.value.decode(batch), "string", _SLICE_IDS
        )
        return when(ids.isNotNull(), text)

    def encode_documents(self, docs: DataFrame) -> DataFrame:
        """Encode each row, returning `doc_id`, `ids`, `n_tokens` and a `round_trips` flag.

        Duplicate rows are each encoded. A null text has null ids and 0 tokens. Each slice is
        encoded and decoded in the same worker, using half the workers of `encode` then `decode`.
        """
        transducer = self._transducer

        def encode_and_verify(batch: pa.RecordBatch) -> dict:
            texts = batch["text"]
            ids = transducer.value.encode(texts)
            return {
                "doc_id": batch["doc_id"],
                "ids": pa.ListArray.from_arrays(
                    ids.offsets, ids.values, mask=texts.is_null()
                ),
                "n_tokens": ids.value_lengths().cast(pa.int64()),
                "round_trips": pc.equal(
                    transducer.value.decode(ids), texts.fill_null("")
                ),
            }

        id_type = dict(docs.dtypes)["doc_id"]
        schema = f"doc_id {id_type}, ids array<int>, n_tokens long, round_trips boolean"
        return map_slices(docs.select("doc_id", "text"), encode_and_verify, schema)
