"""Corpus-wide frequency counting with a fixed-size counter array."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ridelake.llm.blocks import map_blocks
from ridelake.llm.tables import Workspace

_STRIPES = 64
_SCHEMA = "stripe int, source long, counts binary"


def count_cells(
    texts: DataFrame,
    index_fn: Callable[[pa.Array], np.ndarray],
    num_cells: int,
    fan_in: int = 1024,
) -> np.ndarray:
    """Count how often ``index_fn`` returns each cell index across all blocks of ``text``.

    Each task computes partial counts, which are split into stripes and tree-aggregated ``fan_in``
    at a time, so neither task memory nor the result size grows with the corpus.
    """
    stripe_width = -(-num_cells // _STRIPES)

    def compress_counts(counts: np.ndarray) -> bytes:
        # Transpose into byte planes: the high-order planes are mostly zero and compress very well.
        return pa.compress(
            counts.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True
        )

    def decompress_counts(compressed: bytes) -> np.ndarray:
        planes = np.frombuffer(
            pa.decompress(compressed, 8 * stripe_width, "zstd"), np.uint8
        )
        return planes.reshape(8, -1).T.copy().view(np.int64).ravel()

    def count_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[list]:
        counts = np.zeros(_STRIPES * stripe_width, np.int64)
        for block in blocks:
            np.add.at(counts, index_fn(block["text"]), 1)
        for stripe, stripe_counts in enumerate(counts.reshape(_STRIPES, stripe_width)):
            if stripe_counts.any():
                yield [
                    [stripe],
                    [TaskContext.get().partitionId()],
                    [compress_counts(stripe_counts)],
                ]

    def merge_counts(group: pa.Table) -> pa.Table:
        total = sum(decompress_counts(counts.as_py()) for counts in group["counts"])
        return group.slice(0, 1).set_column(
            2, "counts", pa.array([compress_counts(total)])
        )

    totals = np.zeros((_STRIPES, stripe_width), np.int64)
    with Workspace(texts.sparkSession, "counters") as workspace:
        partials = workspace.table(
            map_blocks(texts.select("text"), count_partition, _SCHEMA), "counts"
        )
        while partials.count > _STRIPES:
            rekeyed = partials.rows.withColumn("source", expr(f"source DIV {fan_in}"))
            sums = rekeyed.groupBy("stripe", "source").applyInArrow(
                merge_counts, _SCHEMA
            )
            partials = workspace.table(sums, "sums")
        for row in partials.rows.collect():
            totals[row.stripe] += decompress_counts(row.counts)
    return totals.ravel()[:num_cells]
