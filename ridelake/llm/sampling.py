"""Bounded, repeatable samples of labelled texts, on which the classifiers are fitted."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from ridelake.llm.tables import Workspace


@dataclass(frozen=True)
class SampleBound:
    """The most texts, and the most bytes of text, that a classifier is fitted on."""

    documents: int = 8000
    text_bytes: int = 32 * 2**20


def sample_labelled_texts(
    rows: DataFrame, bound: SampleBound, balanced: bool = False
) -> pa.Table:
    """Distinct whole ``text`` and ``label`` pairs, drawn and ordered by a hash of the text.

    Rows without a label are left out. A ``balanced`` sample gives every label the same share, as
    far as it has rows. A text that would take over a quarter of the bytes is passed over.
    """
    rows = rows.filter(col("label").isNotNull())
    draw = xxhash64("text") / 2.0**64 + 0.5
    with Workspace(rows.sparkSession, "sample") as work:
        if balanced:
            labels = work.table(rows.groupBy("label").count(), "labels")
            rows = rows.join(labels.join_side(), "label")
            rate = bound.documents / max(labels.count, 1) / col("count")
        else:
            # Being a constant, it is applied below any join that brings in the labels.
            rate = bound.documents / max(rows.count(), 1)
        drawn = work.table(
            rows.filter((draw <= rate) & (octet_length("text") <= bound.text_bytes / 4))
            .select(xxhash64("text", "label").alias("order"), "text", "label")
            .distinct(),
            "drawn",
        ).rows
        bytes_so_far = F.sum("bytes").over(Window.orderBy("order"))
        chosen = (
            drawn.select("order", octet_length("text").alias("bytes"))
            .orderBy("order")
            .limit(bound.documents)
            .withColumn("bytes", bytes_so_far)
            .filter(col("bytes") <= bound.text_bytes)
        )
        sample = drawn.join(broadcast(chosen), "order", "semi").toArrow()
    return sample.sort_by("order").select(["text", "label"])
