"""Store a corpus as a single stream of token ids in ``doc_id`` order, with random access to any token.

The folder contains ``shards/``, in the ``addressable_codes`` format, and ``index/``, a Parquet table of
each shard's file name, token count and offset in the stream. The index is written last.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwave.llm import words
from basketwave.llm.addressable_codes import ShardReader, write_shard
from basketwave.llm.ordering import (
    RANGE_BYTES,
    range_partition_id,
    estimate_num_ranges,
    get_shuffle_partitions,
    with_exclusive_prefix_sum,
)
from basketwave.llm.tasks import (
    map_batches,
    map_rows,
    create_output_folder,
    published,
    find_run_starts,
)
from basketwave.llm.tokenizing import TOKEN_ID_DTYPE, get_encoder
from basketwave.sources.executors import resolve_filesystem
from basketwave.sources.folders import Location, materialize

_READ_TOKENS = 1 << 20


@dataclass(frozen=True)
class TokenStore:
    """A token store in ``folder``, on any file system accessible to both Hadoop and Arrow."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int = 0,
        shard_tokens: int = 1 << 22,
    ) -> TokenStore:
        """Tokenize each text without truncation, append ``end_id`` and write the store. Fail if the folder is not empty.

        A null or empty text is stored as just ``end_id``. Rows with duplicate ids are all kept, ordered by
        text, and null ids sort last. A shard is closed once it reaches ``shard_tokens``, and documents are
        never split across shards. Other columns are ignored, and empty input produces an empty store.
        """
        shard_folder = create_output_folder(self.spark, self.folder) / "shards"
        shard_folder.make_folder()
        shard_path = shard_folder.path

        def write_partition(batches):
            partition_id = TaskContext.get().partitionId()
            for shard_index, (doc_ids, lengths, token_ids) in enumerate(
                _iter_shards(batches, tokenizer_path, end_id, shard_tokens)
            ):
                file_name = f"{partition_id:06d}-{shard_index:06d}.dac"
                with published(f"{shard_path}/{file_name}") as stream:
                    write_shard(stream, doc_ids, lengths, token_ids)
                yield [partition_id << 32 | shard_index], [file_name], [len(token_ids)]

        texts_df = docs.select(words.doc_id(), words.text())
        num_ranges = estimate_num_ranges(texts_df, F.col("text"), RANGE_BYTES)
        ranged_df = texts_df.withColumn(
            "range",
            range_partition_id(texts_df, F.col("doc_id"), num_ranges, ["doc_id"]),
        )
        sorted_df = ranged_df.repartitionById(num_ranges, "range").sortWithinPartitions(
            F.col("doc_id").asc_nulls_last(), "text"
        )
        written_df = map_batches(
            sorted_df, write_partition, "shard long, file string, n_tokens long"
        )
        shards_df = materialize(written_df, "token-shards")
        with_exclusive_prefix_sum(
            shards_df, "start", F.col("n_tokens"), ["shard"]
        ).write.parquet(f"{self.folder}/index")
        return self

    def index(self) -> DataFrame:
        """Read the index, with one row per shard: shard, file, n_tokens and start."""
        return self.spark.read.parquet(f"{self.folder}/index")

    def documents(self) -> DataFrame:
        """Read documents from the shards: doc_id, start (stream offset), n_tokens and ids (little-endian uint32)."""
        shard_path = self._shard_path

        def read_documents(batches):
            fs, root = resolve_filesystem(shard_path)
            for shard in (shard for batch in batches for shard in batch.to_pylist()):
                with fs.open_input_file(f"{root}/{shard['file']}") as file:
                    reader = ShardReader(file)
                    doc_ids, doc_offsets = reader.documents()
                    chunk_starts = find_run_starts(doc_offsets[:-1] // _READ_TOKENS)
                    for start, stop in zip(
                        chunk_starts, [*chunk_starts[1:], len(doc_ids)]
                    ):
                        offsets = doc_offsets[start : stop + 1]
                        token_ids = reader.ids(int(offsets[0]), int(offsets[-1]))
                        buffers = [
                            None,
                            pa.py_buffer(
                                (offsets - offsets[0]) * TOKEN_ID_DTYPE.itemsize
                            ),
                            pa.py_buffer(token_ids),
                        ]
                        packed_ids = pa.Array.from_buffers(
                            pa.large_binary(), stop - start, buffers
                        )
                        yield doc_ids[start:stop], shard["start"] + offsets[
                            :-1
                        ], np.diff(offsets), packed_ids

        shards_df = self.index().select("file", "start")
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return map_batches(
            shards_df.repartition(get_shuffle_partitions(shards_df), "file"),
            read_documents,
            schema,
        )

    def ids_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each ``position`` in the stream. Null and out-of-range positions are dropped."""
        shard_path = self._shard_path

        def read_tokens(requests):
            fs, root = resolve_filesystem(shard_path)
            for file_name, shard_requests in groupby(requests, itemgetter(0)):
                with fs.open_input_file(f"{root}/{file_name}") as file:
                    reader = ShardReader(file)
                    for _, start, position in shard_requests:
                        yield position, int(
                            reader.ids(position - start, position - start + 1)[0]
                        )

        bins_expr = f"explode(sequence(start div {_READ_TOKENS}, (start + n_tokens - 1) div {_READ_TOKENS})) AS stretch"
        requests_df = positions.selectExpr(
            "bigint(position) AS position",
            f"bigint(position) div {_READ_TOKENS} AS stretch",
        )
        matched_df = requests_df.join(
            self.index().selectExpr("*", bins_expr), "stretch"
        )
        matched_df = matched_df.filter(
            "position >= start AND position < start + n_tokens"
        ).select("file", "start", "position")
        return map_rows(
            matched_df.sortWithinPartitions("position"),
            read_tokens,
            "position long, token_id long",
        )

    @property
    def _shard_path(self) -> str:
        return (Location.at(self.spark, self.folder) / "shards").path


def _iter_shards(
    batches: Iterator[pa.RecordBatch],
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int,
) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Tokenize the batches and yield the document ids, document lengths and token ids of each shard."""
    doc_ids, lengths, token_ids = [], [], []
    for batch in batches:
        batch_token_ids, offsets = get_encoder(tokenizer_path).encode(
            batch["text"], end_id
        )
        doc_ids += batch["doc_id"].to_pylist()
        lengths.append(np.diff(offsets))
        token_ids.append(batch_token_ids)
        if sum(map(len, token_ids)) >= shard_tokens:
            yield doc_ids, np.concatenate(lengths), np.concatenate(token_ids)
            doc_ids, lengths, token_ids = [], [], []
    if doc_ids:
        yield doc_ids, np.concatenate(lengths), np.concatenate(token_ids)
