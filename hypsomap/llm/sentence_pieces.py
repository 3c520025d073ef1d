"""Encode documents as SentencePiece ids and decode ids back to text."""

from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypsomap.llm.batches import Ragged, slice_batches_by_size
from hypsomap.llm.documents import text_or_empty
from hypsomap.llm.piece_model import SentencePieceModel
from hypsomap.runtime.tasks import map_batches, derive_schema


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    with_decoded: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and the piece ``ids`` of its full text, without BOS or EOS tokens.

    The ids match the SentencePiece library's output. ``with_decoded`` also decodes them in the same pass and adds
    the result as ``decoded``. A null or empty text gives an empty array. Rows are processed independently with no
    shuffle, so document ids may be null or duplicated. Other columns are ignored.
    """
    broadcast_model = _broadcast_model(docs.sparkSession, model_path)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
        for batch in slice_batches_by_size(batches, "text"):
            ids = broadcast_model.value.encode(batch["text"])
            yield [
                batch["id"],
                ids.to_lists(),
                *([broadcast_model.value.decode(ids)] if with_decoded else []),
            ]

    texts_df = docs.select(
        F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    schema = derive_schema(
        texts_df,
        ["text"],
        "ids array<int>, decoded string" if with_decoded else "ids array<int>",
    )
    return map_batches(texts_df, encode_batches, schema).withColumnRenamed(
        "id", id_column
    )


def decode_pieces(
    df: DataFrame, model_path: str, id_column: str = "doc_id", ids_column: str = "ids"
) -> DataFrame:
    """Return each row's id and the ``text`` decoded from its piece ids.

    Null and empty arrays decode to an empty string. Null and out-of-vocabulary piece ids decode as the
    unknown piece.
    """
    broadcast_model = _broadcast_model(df.sparkSession, model_path)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
        for batch in slice_batches_by_size(batches, "ids"):
            ids = pc.list_flatten(batch["ids"]).fill_null(-1).to_numpy()
            lengths = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
            yield [
                batch["id"],
                broadcast_model.value.decode(Ragged.of_lengths(ids, lengths)),
            ]

    encoded_df = df.select(F.col(id_column).alias("id"), F.col(ids_column).alias("ids"))
    return map_batches(
        encoded_df, decode_batches, derive_schema(encoded_df, ["ids"], "text string")
    ).withColumnRenamed("id", id_column)


def _broadcast_model(spark: SparkSession, path: str) -> Broadcast:
    """Load and broadcast the model so executors do not need the file. Its size is bounded by the vocabulary."""
    return spark.sparkContext.broadcast(SentencePieceModel(Path(path).read_bytes()))
