"""Store a tokenized corpus in shard files that can be queried without decoding the token sequence.

The output folder contains ``shards/*.wavelet`` and a Parquet ``manifest`` table, which lists the shards in order
and is written last. Each shard is a zstd-compressed Arrow IPC file with a single row: the document ids, the
document lengths in tokens, and the bit planes of a wavelet matrix over all of the shard's tokens.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypsomap.llm.batches import Ragged, slice_batches_by_size
from hypsomap.llm.documents import text_or_empty
from hypsomap.llm.text_encoder import TextEncoder
from hypsomap.llm.wavelet import WaveletMatrix
from hypsomap.operators.skew import with_running_totals
from hypsomap.runtime.files import create_whole, resolve_uri
from hypsomap.runtime.storage import Folder, checkpoint
from hypsomap.runtime.tasks import map_batches, repartition_for_compute

_TEXT_BATCH_BYTES = 4 << 20
_MANIFEST_SCHEMA = "file string, n_documents long, n_tokens long, start long"


class Shard(NamedTuple):
    """The contents of one shard file. Document ``i`` spans the token range ``[bounds[i], bounds[i + 1])``."""

    doc_ids: pa.Array
    bounds: np.ndarray
    tokens: WaveletMatrix

    @classmethod
    def read(cls, uri: str) -> "Shard":
        filesystem, path = resolve_uri(uri)
        with filesystem.open_input_file(path) as stream:
            doc_ids, lengths, planes = (
                column.flatten()
                for column in pa.ipc.open_file(stream).get_batch(0).columns
            )
        bounds = np.concatenate([[0], np.cumsum(lengths.to_numpy())])
        packed = [np.frombuffer(plane.as_buffer(), np.uint8) for plane in planes]
        return cls(doc_ids, bounds, WaveletMatrix(packed, int(bounds[-1])))

    def write(self, uri: str) -> None:
        planes = pa.array(
            [plane.packed.tobytes() for plane in self.tokens.planes], pa.large_binary()
        )
        columns = {
            "doc_ids": self.doc_ids,
            "lengths": pa.array(np.diff(self.bounds)),
            "planes": planes,
        }
        row = pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(arr)], arr)
                for name, arr in columns.items()
            }
        )
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with create_whole(uri) as stream, pa.ipc.new_file(
            stream, row.schema, options=options
        ) as writer:
            writer.write(row)


@dataclass(frozen=True)
class TokenShards:
    """Reader for a folder written by ``write_token_shards``. Positions are token offsets into the whole corpus."""

    spark: SparkSession
    folder: str

    def manifest(self) -> DataFrame:
        """Return one row per shard with its ``file``, ``n_documents``, ``n_tokens`` and ``start`` position."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self.folder}/manifest"
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and token ``ids`` (little-endian uint32)."""

        def decode_shard(shard: Shard, start: int) -> list:
            token_ids = Ragged(shard.tokens.values().astype("<u4"), shard.bounds)
            return [
                shard.doc_ids,
                start + shard.bounds[:-1],
                np.diff(shard.bounds),
                token_ids.to_bytes(),
            ]

        return self._ask(
            self.manifest(),
            decode_shard,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the ``token_id`` at each in-range ``position``, reading only the shards that contain one."""
        requested = np.unique(np.array(positions, np.int64))

        def lookup_tokens(shard: Shard, start: int) -> list:
            shard_positions = requested[
                (requested >= start) & (requested < start + shard.tokens.length)
            ]
            return [shard_positions, shard.tokens.access(shard_positions - start)]

        first = F.col("start")
        last = F.col("start") + F.col("n_tokens") - 1
        has_position = F.exists(
            F.lit(requested.tolist()).cast("array<long>"),
            lambda pos: pos.between(first, last),
        )
        return self._ask(
            self.manifest().filter(has_position),
            lookup_tokens,
            "position long, token_id long",
        )

    def count_tokens(self, token_ids: Sequence[int]) -> DataFrame:
        """Return ``n_occurrences`` for each ``token_id``, using two rank queries per bit plane and shard."""
        distinct_ids = sorted(set(token_ids))

        def count_in_shard(shard: Shard, _: int) -> list:
            return [
                distinct_ids,
                [shard.tokens.count(token_id) for token_id in distinct_ids],
            ]

        shard_counts = self._ask(
            self.manifest(), count_in_shard, "token_id long, n_here long"
        )
        return shard_counts.groupBy("token_id").agg(
            F.sum("n_here").alias("n_occurrences")
        )

    def occurrences(self, phrase: Sequence[int]) -> DataFrame:
        """Return the ``doc_id``, document ``offset`` and corpus ``position`` of each match of ``phrase``.

        Matches never span documents. Each shard locates the phrase's rarest token in that shard, then checks the
        adjacent tokens.
        """

        def find_matches(shard: Shard, start: int) -> list:
            rarest_offset = min(
                range(len(phrase)),
                key=lambda offset: shard.tokens.count(phrase[offset]),
            )
            matches = shard.tokens.find(phrase[rarest_offset]) - rarest_offset
            matches = matches[
                matches + len(phrase)
                <= shard.bounds[np.searchsorted(shard.bounds, matches, "right")]
            ]
            for offset, token_id in enumerate(phrase):
                matches = matches[shard.tokens.access(matches + offset) == token_id]
            doc_indices = np.searchsorted(shard.bounds, matches, "right") - 1
            return [
                shard.doc_ids.take(doc_indices),
                matches - shard.bounds[doc_indices],
                start + matches,
            ]

        return self._ask(
            self.manifest(), find_matches, "doc_id long, offset long, position long"
        )

    def _ask(
        self,
        manifest_df: DataFrame,
        query_fn: Callable[[Shard, int], list],
        schema: str,
    ) -> DataFrame:
        root = Folder(self.spark, self.folder).uri()

        def query_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
            for entry in itertools.chain.from_iterable(
                batch.to_pylist() for batch in batches
            ):
                yield query_fn(Shard.read(f"{root}/{entry['file']}"), entry["start"])

        return map_batches(
            repartition_for_compute(manifest_df.select("file", "start"), "file"),
            query_shards,
            schema,
        )


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 1 << 22,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> TokenShards:
    """Tokenize each full text, append ``end_id``, and write the tokens to a new ``folder``, ordered by integer id.

    Each shard holds about ``shard_tokens`` tokens, and documents are never split across shards. A null or empty
    text is encoded as just ``end_id``. Every row is written: null ids sort first, and duplicate ids are ordered by
    text. Empty input produces an empty manifest, and extra columns are ignored. Task retries are idempotent.
    """
    spark = docs.sparkSession
    if Folder(spark, folder).names():
        raise FileExistsError(f"{folder} is not empty")
    root = Folder(spark, folder).uri()
    encoder = spark.sparkContext.broadcast(
        TextEncoder(Path(tokenizer_path).read_text("utf-8"))
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
        chunks = _encode_shard_chunks(batches, encoder.value, end_id, shard_tokens)
        for shard_id, shard_chunks in itertools.groupby(
            chunks, key=lambda chunk: chunk[0]
        ):
            _, doc_ids, lengths, token_ids = zip(*shard_chunks)
            tokens = Ragged.of_lengths(
                np.concatenate(token_ids), np.concatenate(lengths)
            )
            shard = Shard(
                pa.concat_arrays(doc_ids),
                tokens.bounds,
                WaveletMatrix.of(tokens.values),
            )
            shard_path = (
                f"shards/{TaskContext.get().partitionId():08d}-{shard_id:08d}.wavelet"
            )
            shard.write(f"{root}/{shard_path}")
            yield [[shard_path], [len(shard.doc_ids)], [shard.tokens.length]]

    sorted_docs = (
        docs.select(
            F.col(id_column).cast("long").alias("id"),
            text_or_empty(text_column).alias("text"),
        )
        .repartitionByRange("id")
        .sortWithinPartitions("id", "text")
    )
    shards = checkpoint(
        map_batches(
            sorted_docs, write_partition, "file string, n_documents long, n_tokens long"
        )
    )
    shard_offsets = with_running_totals(shards, ["file"], {"end": "n_tokens"})
    shard_offsets.selectExpr("* EXCEPT (end)", "end - n_tokens AS start").write.parquet(
        f"{root}/manifest"
    )
    return TokenShards(spark, root)


def _encode_shard_chunks(
    batches: Iterable[pa.RecordBatch],
    encoder: TextEncoder,
    end_id: int,
    shard_tokens: int,
) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray]]:
    """Yield ``(shard_id, doc_ids, lengths, tokens)`` for each chunk of documents that start in the same shard."""
    token_offset = 0
    for batch in slice_batches_by_size(batches, "text", _TEXT_BATCH_BYTES):
        encoded = encoder.encode(batch["text"])
        tokens = np.insert(encoded.values, encoded.bounds[1:], end_id)
        bounds = encoded.bounds + np.arange(len(encoded.bounds))
        shard_ids, starts = np.unique(
            (token_offset + bounds[:-1]) // shard_tokens, return_index=True
        )
        for shard_id, lo, hi in zip(
            shard_ids.tolist(), starts, [*starts[1:], batch.num_rows]
        ):
            yield shard_id, batch["id"][lo:hi], np.diff(bounds[lo : hi + 1]), tokens[
                bounds[lo] : bounds[hi]
            ]
        token_offset += len(tokens)
