"""Store token ids as Arrow IPC stream files that training loops can memory-map.

Documents are concatenated in ascending id order and packed into fixed-length sequences. A record
batch holds ``input_ids`` and ``attention_mask`` as fixed-size lists, and lists the documents that
start in each sequence. Only the last sequence of a file is padded.

Each task attempt writes its own file. The Parquet table ``index`` lists only the files of attempts
that Spark committed, so readers never see output from failed or duplicate attempts.
"""

import uuid
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from os.path import abspath

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, substring

from ridelake.llm.blocks import slice_bytes, map_blocks
from ridelake.llm.corpus import select_texts
from ridelake.llm.tables import Workspace
from ridelake.llm.tokens import TOKEN_DTYPE, Encoder
from ridelake.sources import storage

_FILE_SCHEMA = (
    "part int, file string, n_documents long, n_sequences long, n_tokens long"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, token_ids binary"
_RANGE_KEY_LENGTH = 32


@dataclass(frozen=True)
class BatchLayout:
    """Dimensions and padding token of the record batches."""

    sequence_length: int = 2048
    sequences_per_batch: int = 512
    pad_id: int = 0

    def __post_init__(self):
        if min(self.sequence_length, self.sequences_per_batch) < 1:
            raise ValueError(f"sizes must be positive: {self}")


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: Encoder,
    *,
    end_id: int,
    layout: BatchLayout = BatchLayout(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, write files to a new folder and return their index.

    Token ids use 16 bits if the vocabulary fits, otherwise 32. Documents are never truncated and
    may span multiple sequences. Null text is treated as empty. Null document ids sort first, and
    rows with the same id are ordered by text. Empty input produces an empty index.
    """
    spark = docs.sparkSession
    if storage.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    storage.make_folder(spark, folder)
    folder_uri = _resolve_uri(spark, folder)
    fits_uint16 = max(encoder.vocabulary_size - 1, end_id, layout.pad_id) < 2**16
    encoder = encoder.for_tasks(spark)

    def write_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[list]:
        encoded = ((b["doc_id"], *encoder.encode(b["text"], end_id)) for b in blocks)
        batches = _iter_record_batches(
            encoded, layout, np.uint16 if fits_uint16 else np.uint32
        )
        yield from _write_file(batches, folder_uri, TaskContext.get().partitionId())

    texts = select_texts(docs, id_col, text_col)
    # The text prefix spreads duplicate or null ids across partitions while preserving sort order.
    partitioned = texts.repartitionByRange(
        "doc_id", substring("text", 1, _RANGE_KEY_LENGTH)
    )
    sorted_texts = partitioned.sortWithinPartitions("doc_id", "text")
    # This unpartitioned window only processes one row per task.
    preceding_parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = {
        f"first_{unit}": coalesce(F.sum(f"n_{unit}s").over(preceding_parts), lit(0))
        for unit in ("sequence", "token")
    }
    with Workspace(spark, "token-files") as workspace:
        files = workspace.table(
            map_blocks(sorted_texts, write_partition, _FILE_SCHEMA), "files"
        )
        files.rows.withColumns(offset_cols).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read all documents from the token files, with each one's global token offset as ``start``.

    ``token_ids`` holds the token ids, including the end id, as little-endian 32-bit integers.
    """
    folder_uri = _resolve_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with _open_file(f"{folder_uri}/{entry['file']}") as source:
                yield from _iter_document_batches(
                    pa.ipc.open_stream(source), entry["first_token"]
                )

    index = spark.read.parquet(f"{folder}/index").select("file", "first_token")
    return index.repartition(max(index.count(), 1)).mapInArrow(
        read_partition, _DOCUMENT_SCHEMA
    )


class SequenceReader:
    """Random-access reader for a folder's sequences. Local files are memory-mapped, not copied."""

    def __init__(self, folder: str, open_files: int = 64):
        self._folder = folder
        fs, path = _get_filesystem(f"{folder}/index")
        self._index = pq.read_table(path, filesystem=fs).sort_by("part").to_pydict()
        self._batches = lru_cache(open_files)(self._map_file)

    def __len__(self) -> int:
        return sum(self._index["first_sequence"][-1:] + self._index["n_sequences"][-1:])

    def __getitem__(self, idx: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views."""
        if not 0 <= idx < len(self):
            raise IndexError(f"no sequence {idx} among {len(self)}")
        file_idx = bisect_right(self._index["first_sequence"], idx) - 1
        batches = self._batches(self._index["file"][file_idx])
        batch, row = divmod(
            idx - self._index["first_sequence"][file_idx], len(batches[0])
        )
        ids, mask = (
            batches[batch][name][row].values for name in ("input_ids", "attention_mask")
        )
        return ids.to_numpy(zero_copy_only=True), mask

    def _map_file(self, file_name: str) -> list[pa.RecordBatch]:
        return list(pa.ipc.open_stream(_open_file(f"{self._folder}/{file_name}")))


def _iter_record_batches(
    encoded: Iterator[tuple[pa.Array, np.ndarray, np.ndarray]],
    layout: BatchLayout,
    id_type: type,
) -> Iterator[pa.RecordBatch]:
    """Pack encoded documents into fixed-size record batches. The last batch may be smaller."""
    capacity = layout.sequence_length * layout.sequences_per_batch
    ids = np.empty(0, id_type)
    doc_ids = pa.array([], pa.int64())
    starts = np.empty(0, np.int64)
    for block_doc_ids, block_token_ids, offsets in encoded:
        doc_ids = pa.concat_arrays([doc_ids, block_doc_ids])
        starts = np.concatenate([starts, len(ids) + offsets[:-1]])
        ids = np.concatenate([ids, block_token_ids.astype(id_type)])
        while len(ids) >= capacity:
            n_docs = int(np.searchsorted(starts, capacity))
            yield _build_record_batch(
                ids[:capacity], doc_ids[:n_docs], starts[:n_docs], layout
            )
            ids = ids[capacity:]
            doc_ids = doc_ids[n_docs:]
            starts = starts[n_docs:] - capacity
    if len(ids):
        yield _build_record_batch(ids, doc_ids, starts, layout)


def _build_record_batch(
    ids: np.ndarray, doc_ids: pa.Array, starts: np.ndarray, layout: BatchLayout
) -> pa.RecordBatch:
    length = layout.sequence_length
    padded = np.pad(ids, (0, -len(ids) % length), constant_values=layout.pad_id)
    mask = np.pad(np.ones(len(ids), bool), (0, -len(ids) % length))
    list_offsets = np.searchsorted(
        starts, np.arange(0, len(padded) + 1, length)
    ).astype(np.int32)
    doc_offsets = (starts % length).astype(np.int32)
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(pa.array(mask), length),
            "doc_ids": pa.ListArray.from_arrays(list_offsets, doc_ids),
            "doc_offsets": pa.ListArray.from_arrays(list_offsets, doc_offsets),
        }
    )


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, part: int
) -> Iterator[list]:
    """Write the batches, if there are any, and yield the file's index entry."""
    batch = next(batches, None)
    if batch is None:
        return
    file_name = f"tokens-{part:06d}-{uuid.uuid4().hex[:12]}.arrows"
    fs, path = _get_filesystem(f"{folder}/{file_name}")
    n_documents = n_sequences = n_tokens = 0
    with fs.open_output_stream(path) as sink, pa.ipc.new_stream(
        sink, batch.schema
    ) as writer:
        while batch is not None:
            writer.write_batch(batch)
            n_documents += len(batch["doc_ids"].values)
            n_sequences += len(batch)
            n_tokens += batch["attention_mask"].values.true_count
            batch = next(batches, None)
    yield [[part], [file_name], [n_documents], [n_sequences], [n_tokens]]


def _iter_document_batches(
    batches: Iterator[pa.RecordBatch], position: int
) -> Iterator[pa.RecordBatch]:
    """Yield a file's documents, buffering the last one since it may continue in the next batch."""
    buffer = []
    doc_ids = pa.array([], pa.int64())
    starts = np.empty(0, np.int64)
    for batch in batches:
        offsets = batch["doc_offsets"]
        rows = offsets.value_parent_indices().to_numpy().astype(np.int64)
        new_starts = (
            position
            + rows * batch["input_ids"].type.list_size
            + offsets.flatten().to_numpy()
        )
        n_tokens = batch["attention_mask"].flatten().true_count
        buffer.append(batch["input_ids"].flatten().to_numpy()[:n_tokens])
        position += n_tokens
        if len(new_starts):
            doc_ids = pa.concat_arrays([doc_ids, batch["doc_ids"].flatten()])
            starts = np.concatenate([starts, new_starts])
            ids = np.concatenate(buffer)
            yield _build_document_batch(doc_ids[:-1], starts, ids)
            buffer = [ids[starts[-1] - starts[0] :]]
            doc_ids = doc_ids[-1:]
            starts = starts[-1:]
    yield _build_document_batch(
        doc_ids, np.append(starts, position), np.concatenate(buffer)
    )


def _build_document_batch(
    doc_ids: pa.Array, offsets: np.ndarray, ids: np.ndarray
) -> pa.RecordBatch:
    token_ids = slice_bytes(
        ids.astype(TOKEN_DTYPE), (offsets - offsets[0]) * TOKEN_DTYPE.itemsize
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "start": offsets[:-1],
            "token_ids": token_ids.cast(pa.binary()),
        }
    )


def _resolve_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URI, which resolves the same way on every node."""
    fs, path = storage.get_filesystem_and_path(spark, folder)
    return fs.resolvePath(path).toUri().toASCIIString().rstrip("/")


def _get_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    uri = uri.replace("s3a://", "s3://", 1) if ":/" in uri else abspath(uri)
    return pyarrow.fs.FileSystem.from_uri(uri)


def _open_file(uri: str) -> pa.NativeFile:
    fs, path = _get_filesystem(uri)
    is_local = isinstance(fs, pyarrow.fs.LocalFileSystem)
    return pa.memory_map(path) if is_local else fs.open_input_stream(path)
