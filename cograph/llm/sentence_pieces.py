"""SentencePiece encoding with byte offsets into the original text, and decoding.

Normalisation rewrites a text before tokenization, so offsets cannot be derived from piece lengths. The
model's character map is applied by longest-prefix match while recording the source offset of every byte,
and each piece is mapped back through that alignment. Each operator is a scan without a shuffle.
"""

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cograph.llm.batches import sliced_udf
from cograph.llm.columns import valid_utf8_bytes, with_struct_fields
from cograph.llm.encoders import broadcast_tokenizer

_PIECES_SCHEMA = "ids array<int>, starts array<int>, stops array<int>"


def encode_pieces(
    docs: DataFrame, model_path: str, add_begin: bool = False, add_end: bool = True
) -> DataFrame:
    """Add or replace the ``sentencepiece`` token ``ids`` and their UTF-8 byte offsets, ``starts`` and ``stops``.

    When one character or normalisation rule produces several pieces, the last gets the span and the others
    get empty spans. A null or empty text gets only the requested BOS and EOS ids. Invalid UTF-8 bytes are
    first replaced with U+FFFD, and offsets refer to the sanitised text. Texts are never truncated. Rows are
    encoded independently, so null and duplicate document ids have no effect. Empty input gives empty output.
    """
    model = _broadcast_model(docs.sparkSession, model_path)
    pieces = sliced_udf(
        lambda texts: model.value.load().pieces(texts, add_begin, add_end),
        _PIECES_SCHEMA,
        valid_utf8_bytes(),
    )
    return with_struct_fields(docs, pieces)


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode the ``ids`` column to text, adding or replacing the ``decoded`` column.

    Null ids are skipped, and a null or empty list decodes to an empty string. An out-of-vocabulary id fails the job.
    """
    model = _broadcast_model(df.sparkSession, model_path)
    ids = F.coalesce(F.array_compact("ids"), F.array()).cast("array<int>")
    return df.withColumn(
        "decoded",
        sliced_udf(lambda id_lists: model.value.load().decode(id_lists), "string", ids),
    )


def encode_and_decode(
    docs: DataFrame, model_path: str, add_begin: bool = False, add_end: bool = True
) -> DataFrame:
    """Apply :func:`encode_pieces` then :func:`decode_pieces`, using one Python worker per task instead of two."""
    model = _broadcast_model(docs.sparkSession, model_path)

    def round_trip(texts: pa.Array) -> pa.StructArray:
        ids, starts, stops = (
            model.value.load().pieces(texts, add_begin, add_end).flatten()
        )
        columns = [ids, starts, stops, model.value.load().decode(ids)]
        return pa.StructArray.from_arrays(
            columns, ["ids", "starts", "stops", "decoded"]
        )

    return with_struct_fields(
        docs,
        sliced_udf(round_trip, f"{_PIECES_SCHEMA}, decoded string", valid_utf8_bytes()),
    )


def _broadcast_model(spark: SparkSession, path: str) -> Broadcast:
    if not path.endswith(".model"):
        raise ValueError(f"expected a SentencePiece .model file, got {path}")
    return broadcast_tokenizer(spark, path)
