"""Benchmark contamination detection in training documents using a positional index."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    when,
)

from ridelake.llm.corpus import select_unique_texts, text_or_empty
from ridelake.llm.positional_index import PositionalIndex, index_terms
from ridelake.llm.skew import lookup_join
from ridelake.llm.tables import Workspace, materialize_for_session


class Contamination(NamedTuple):
    """The result of ``find_contamination``.

    ``matches`` has ``doc_id, item_id, start, length, distance`` for each benchmark window match,
    measured in words. ``documents`` has one row per document with ``n_words``, ``n_hit`` (words
    covered by exact matches), ``item_ids`` (exactly matched items, sorted as strings),
    ``n_near_matches`` (matches with a distance above 0) and ``contaminated``.
    """

    matches: DataFrame
    documents: DataFrame


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    slop: int = 0,
    hit_percent: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Contamination:
    """Index the documents and search them for every window of the ``item_id, text`` benchmark.

    A window is ``window`` consecutive words of an item; a shorter item forms a single window. A
    document is contaminated if exact matches cover at least one word and at least ``hit_percent``
    percent of its words. Near matches with words up to ``slop`` positions off are also reported.

    Null text has no words, so a null item matches nothing and a null document is clean. Items and
    documents with a null id are dropped. Duplicate items count once, and documents are deduplicated
    by id, keeping the maximum text. An empty benchmark leaves every document clean, and an empty
    corpus produces empty results.
    """
    if window < 1 or slop < 0:
        raise ValueError(
            "the window must be positive, and the slop must not be negative"
        )
    with Workspace(docs.sparkSession, "decontamination") as workspace:
        index = PositionalIndex.build(
            select_unique_texts(docs, id_col, text_col), workspace.path("index")
        )
        windows = _build_benchmark_windows(benchmark, window)
        unique_phrases = windows.select("terms").distinct()
        unique_phrases = unique_phrases.withColumn(
            "phrase_id", monotonically_increasing_id()
        )
        phrases = workspace.table(unique_phrases, "phrases").rows
        items = workspace.table(
            windows.join(phrases, "terms").drop("terms").distinct(), "items"
        )
        hits = lookup_join(
            index.search(phrases, workspace, slop),
            items,
            "phrase_id",
            ["doc_id", "start"],
        )
        hits = hits.select("doc_id", "item_id", "start", "length", "distance")
        matches = materialize_for_session(hits, "benchmark-matches").rows
        doc_lengths = materialize_for_session(index.lengths(), "document-lengths").rows
    return Contamination(
        matches, _aggregate_by_document(doc_lengths, matches, hit_percent)
    )


def _build_benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    words = col("words")
    window_starts = sequence(lit(1), greatest(size(words) - window_size + 1, lit(1)))
    return (
        benchmark.filter(col("item_id").isNotNull())
        .select("item_id", index_terms(text_or_empty("text")).alias("words"))
        .filter(size(words) > 0)
        .withColumn("first", explode(window_starts))
        .select("item_id", F.slice(words, "first", window_size).alias("terms"))
    )


def _aggregate_by_document(
    doc_lengths: DataFrame, matches: DataFrame, hit_percent: int
) -> DataFrame:
    is_exact = col("distance") == 0
    end = when(is_exact, col("start") + col("length"))
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    preceding_rows = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    newly_covered = greatest(
        end - greatest("start", F.max(end).over(preceding_rows)), lit(0)
    )
    match_stats = (
        matches.withColumn("newly_hit", newly_covered)
        .groupBy("doc_id")
        .agg(
            F.sum("newly_hit").alias("n_hit"),
            collect_set(when(is_exact, col("item_id").cast("string"))).alias(
                "item_ids"
            ),
            count_if(~is_exact).alias("n_near_matches"),
        )
    )
    n_hit = col("n_hit")
    return (
        doc_lengths.join(match_stats, "doc_id", "left")
        .fillna(0, ["n_hit", "n_near_matches"])
        .withColumn("item_ids", sort_array(coalesce("item_ids", array())))
        .withColumn(
            "contaminated", (n_hit > 0) & (100 * n_hit >= hit_percent * col("n_words"))
        )
    )
