"""Read and write a corpus as binary shards of token ids, packed with Simple-8b.

A folder contains `shards/*.s8b` and a Parquet table `manifest` that lists each shard with its global token
offset. The manifest is written last and is the source of truth, so orphaned files from failed tasks are
never read. Shards are little-endian, with this layout:

    8 bytes     "SIMPLE8B"
    6 x int64   document, block, word and escape counts; the escape marker; bytes per escaped id
    int64       document ids, followed by the documents' token offsets
    int64       block offsets into the words, followed by block offsets into the escaped ids
    uint64      packed words
    uint        escaped ids
    uint8       null mask: 1 for each document whose id is null

Tasks open shards through PyArrow, so the folder must be on a file system that PyArrow can access.
"""

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundtally.files import Files
from fundtally.llm.arrays import binary_array, chunk_by_bytes
from fundtally.llm.corpus import doc_key_columns, clean_text
from fundtally.llm.simple8b import PackedIds, pack
from fundtally.llm.tasks import Workspace
from fundtally.llm.tokenizing import ENCODED_BYTES, TextEncoder, broadcast_encoder
from fundtally.session import repartition_across_cores

_MAGIC = b"SIMPLE8B"


@dataclass(frozen=True)
class Shard:
    """The documents in one shard file. Document i has the tokens from `bounds[i]` up to `bounds[i + 1]`."""

    doc_ids: pa.Array
    bounds: np.ndarray
    tokens: PackedIds

    def document(self, index: int) -> np.ndarray:
        """Decode one document's token ids without unpacking the whole shard."""
        return self.tokens.decode(int(self.bounds[index]), int(self.bounds[index + 1]))

    def to_bytes(self) -> bytes:
        """Serialize the shard to its binary file format."""
        tokens = self.tokens
        counts = [
            len(self.doc_ids),
            len(tokens.word_offsets) - 1,
            len(tokens.words),
            len(tokens.escapes),
        ]
        header = [*counts, tokens.escape_mark, tokens.escapes.itemsize]
        index = [
            header,
            self.doc_ids.fill_null(0),
            self.bounds,
            tokens.word_offsets,
            tokens.escape_offsets,
        ]
        sections = [
            np.concatenate(index, dtype="<i8"),
            tokens.words.astype("<u8"),
            tokens.escapes.astype(f"<u{tokens.escapes.itemsize}"),
            np.asarray(self.doc_ids.is_null()),
        ]
        return b"".join([_MAGIC, *(section.tobytes() for section in sections)])

    @classmethod
    def from_bytes(cls, content: bytes) -> "Shard":
        """Deserialize a shard. Raises ValueError if the content is truncated or is not a shard."""
        if not content.startswith(_MAGIC):
            raise ValueError("This is not a shard of token ids.")
        offset = len(_MAGIC)

        def read_section(dtype: str, count: int) -> np.ndarray:
            nonlocal offset
            values = np.frombuffer(content, dtype, count, offset)
            offset += values.nbytes
            return values

        doc_count, block_count, word_count, escape_count, escape_mark, escape_bytes = (
            read_section("<i8", 6).tolist()
        )
        doc_ids, bounds = read_section("<i8", doc_count), read_section(
            "<i8", doc_count + 1
        )
        word_offsets, escape_offsets = read_section(
            "<i8", block_count + 1
        ), read_section("<i8", block_count + 1)
        words, escapes = read_section("<u8", word_count), read_section(
            f"<u{escape_bytes}", escape_count
        )
        tokens = PackedIds(words, word_offsets, escapes, escape_offsets, escape_mark)
        return cls(pa.array(doc_ids, mask=read_section("?", doc_count)), bounds, tokens)


def _resolve_path(folder: str, filename: str) -> tuple[FileSystem, str]:
    fs, path = FileSystem.from_uri(folder)
    return fs, f"{path}/{filename}"


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    encoder: Callable[[], TextEncoder],
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex[:12]
    shard_batches = (
        batch[chunk]
        for batch in batches
        for chunk in chunk_by_bytes(batch["text"], ENCODED_BYTES)
    )
    token_offset = 0
    for shard_index, rows in enumerate(shard_batches):
        ids, bounds = encoder().encode(rows["text"], end_id)
        filename = f"{partition_id:07}-{shard_index:05}-{attempt_id}.s8b"
        fs, path = _resolve_path(folder, filename)
        with fs.open_output_stream(path) as file:
            file.write(Shard(rows["doc_id"], bounds, pack(ids)).to_bytes())
        shard_metadata = {
            "start": [token_offset],
            "n_documents": [len(rows)],
            "n_tokens": [len(ids)],
        }
        yield pa.record_batch(
            {"part": [partition_id], "shard": [filename], **shard_metadata}
        )
        token_offset += len(ids)


def write_token_files(
    documents: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize every document, append `end_id`, and write the token ids in ascending order of `doc_id`.

    Texts are shuffled once, to range-partition them by id. Every row is written, including duplicates, and null
    ids sort last. A null or empty text produces only `end_id`. A text is never split across shards, other
    columns are ignored, and empty input produces an empty manifest.
    Raises FileExistsError if the folder already has a manifest.
    """
    spark = documents.sparkSession
    fs = Files(spark, folder)
    if fs.exists(f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files.")
    fs.make_folder(f"{folder}/shards")

    sort_keys = [F.asc_nulls_last("doc_id"), "digest"]
    texts_df = documents.select(
        *doc_key_columns(), clean_text(), F.spark_partition_id().alias("origin")
    )
    sorted_df = (
        texts_df.repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    encoder = broadcast_encoder(spark, tokenizer_path)
    write_partition = partial(
        _write_shards, folder=fs.uri(f"{folder}/shards"), encoder=encoder, end_id=end_id
    )
    written_df = sorted_df.mapInArrow(
        write_partition,
        "part long, shard string, start long, n_documents long, n_tokens long",
    )
    with Workspace(spark, "token-files") as workspace:
        shards_df = workspace.table(written_df)
        # The unpartitioned window is safe because it only receives one row per task.
        partitions_df = shards_df.groupBy("part").agg(F.sum("n_tokens").alias("size"))
        partitions_df = partitions_df.select(
            "part",
            (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias(
                "before"
            ),
        )
        manifest_df = shards_df.join(partitions_df, "part").withColumn(
            "start", F.col("before") + F.col("start")
        )
        manifest_df.drop("part", "before").write.parquet(f"{folder}/manifest")


def _read_shards(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        fs, path = _resolve_path(folder, entry["shard"])
        with fs.open_input_file(path) as file:
            shard = Shard.from_bytes(file.read())
        ids = binary_array(
            shard.tokens.decode(0, entry["n_tokens"]).astype("<u4"), shard.bounds
        )
        token_ranges = {
            "start": entry["start"] + shard.bounds[:-1],
            "n_tokens": np.diff(shard.bounds),
        }
        yield pa.record_batch({"doc_id": shard.doc_ids, **token_ranges, "ids": ids})


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document, with its `doc_id`, global token offset `start`, `n_tokens` and `ids`.

    `ids` is a binary value of little-endian unsigned 32-bit integers, readable with `numpy.frombuffer`.
    """
    read_partition = partial(
        _read_shards, folder=Files(spark, folder).uri(f"{folder}/shards")
    )
    manifest_df = spark.read.parquet(f"{folder}/manifest")
    return repartition_across_cores(manifest_df).mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )
