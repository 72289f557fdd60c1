"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory containing the
``labels`` and ``benchmark`` tables. The four filter stages return the retained rows with all
columns unchanged. They treat null text as empty, drop rows without a ``doc_id``, and deduplicate by
``doc_id``, keeping the row whose text sorts last. Every stage returns no rows for empty input.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from ridelake.llm import plans
from ridelake.llm.corpus import deduplicate_by_id, exclude_ids
from ridelake.llm.decontamination import find_contamination
from ridelake.llm.exact_dedup import exact_duplicates
from ridelake.llm.jaccard_join import jaccard_components
from ridelake.llm.quality import assess_quality
from ridelake.llm.shingles import SimilarityConfig
from ridelake.llm.tables import (
    SMALL_ARROW_BATCH_CONFIG,
    Workspace,
    materialize_for_session,
)
from ridelake.session import build_session, with_settings


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a quality score of at least 0.3, or all of them if none is labelled."""
    docs = deduplicate_by_id(docs)
    model = plans.train_corpus_quality_model(docs, plans.load(spark, sf_dir, "labels"))
    filtered_df = docs.filter(
        assess_quality(model, "text")["score"] >= plans.MIN_QUALITY_SCORE
    )
    return with_settings(filtered_df, SMALL_ARROW_BATCH_CONFIG)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest ID."""
    docs = deduplicate_by_id(docs)
    return _drop_rejected(docs, exact_duplicates(docs), ~col("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest ID in each connected component.

    Documents are linked if the Jaccard similarity of their five-word shingles is at least 0.8.
    """
    docs = deduplicate_by_id(docs)
    components_df = jaccard_components(docs, SimilarityConfig(words=5, threshold=0.8))
    return _drop_rejected(docs, components_df, col("doc_id") != col("component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    docs = deduplicate_by_id(docs)
    contamination = find_contamination(docs, plans.load(spark, sf_dir, "benchmark"))
    return _drop_rejected(docs, contamination.documents, col("contaminated"))


def pack(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences at ``output`` and return one row per segment."""
    return plans.packed_pieces(docs, output)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results as Parquet."""
    *filter_stages, (_, last_stage) = STAGES
    docs = plans.load(spark, sf_dir)
    with Workspace(spark, "corpus-pipeline") as workspace:
        for name, stage in filter_stages:
            docs = workspace.table(stage(spark, docs, sf_dir), name).rows
        return last_stage(spark, docs, sf_dir, output)


def _drop_rejected(
    docs: DataFrame, decisions_df: DataFrame, is_rejected: Column
) -> DataFrame:
    return exclude_ids(
        docs,
        materialize_for_session(
            decisions_df.filter(is_rejected).select("doc_id"), "rejected"
        ),
    )


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new Parquet table for the packed sequences")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir, args.output)


if __name__ == "__main__":
    main()
