"""Apply the corpus operators, with production parameters, to the tables in a dataset directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    inline,
    octet_length,
    sha2,
    size,
    substring,
    transform,
)

from ridelake.llm.decontamination import find_contamination
from ridelake.llm.exact_dedup import find_exact_duplicates
from ridelake.llm.identifiers import IDENTIFIER_KINDS
from ridelake.llm.jaccard_join import jaccard_components
from ridelake.llm.language import identify_language, train_language_model
from ridelake.llm.line_chunks import remove_repeated_chunks
from ridelake.llm.packing import SequenceLimits, pack_conversations, pack_examples
from ridelake.llm.quality import QualityModel, assess_quality, train_quality_model
from ridelake.llm.sanitisation import sanitise
from ridelake.llm.shingles import SimilarityConfig
from ridelake.llm.suffix_array import remove_repeated_passages
from ridelake.llm.token_files import read_documents, write_token_files
from ridelake.llm.tokens import TOKEN_DTYPE, Encoder
from ridelake.sources.scratch import new_scratch_path

MIN_QUALITY_SCORE = 0.3


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a dataset table, such as ``documents`` or ``benchmark``."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read one of the corpus tables."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from all model training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_corpus_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a quality model on the labelled documents that are not held out."""
    train_labels = labels.filter(~is_held_out()).select("doc_id", "quality")
    return train_quality_model(
        docs.select("doc_id", "text").join(train_labels, "doc_id")
    )


def packed_pieces(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write 2048-token sequences, to a scratch path by default, and return the piece locations."""
    path = path or new_scratch_path(docs.sparkSession, "sequences")
    sequences = pack_examples(docs, path, Encoder(), end_id=1, fill_gaps_from=16)

    def add_checksum(piece: Column) -> Column:
        start_byte = piece["offset"] * TOKEN_DTYPE.itemsize + 1
        n_bytes = piece["length"] * TOKEN_DTYPE.itemsize
        ids = substring("token_ids", start_byte.cast("int"), n_bytes.cast("int"))
        return piece.withField("ids_crc32", crc32(ids))

    return sequences.select(
        "sequence_id", inline(transform("pieces", add_checksum))
    ).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def redact_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's redacted text and the spans of its identifiers and sensitive terms."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return sanitise(load(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        col("text").alias("sanitised_text"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of near-duplicates at 0.9 Jaccard similarity on 3-word shingles."""
    return jaccard_components(
        load(spark, data_dir), SimilarityConfig(words=3, threshold=0.9)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality and whether it meets the threshold."""
    docs = load(spark, data_dir)
    model = train_corpus_quality_model(docs, load(spark, data_dir, "labels"))
    return docs.select("doc_id", assess_quality(model, "text").alias("quality")).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "quality.score",
        (col("quality.score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
        "quality.n_passages",
        "quality.key_passage",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return the piece locations."""
    return packed_pieces(load(spark, data_dir))


def packed_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all conversations into 2048-token sequences with at most 75% loss tokens."""
    turns = load(spark, data_dir, "conversations")
    path = new_scratch_path(spark, "sequences")
    return pack_conversations(
        turns, path, Encoder(), end_id=1, limits=SequenceLimits(loss_tokens=1536)
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to Arrow files, then read them back and summarise each document."""
    output_dir = new_scratch_path(spark, "token-files")
    write_token_files(load(spark, data_dir), output_dir, Encoder(), end_id=0)
    return read_documents(spark, output_dir).select(
        "doc_id",
        "start",
        (octet_length("token_ids") / TOKEN_DTYPE.itemsize)
        .cast("long")
        .alias("n_tokens"),
        crc32("token_ids").alias("ids_crc32"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on those that are not held out."""
    docs = load(spark, data_dir)
    model = train_language_model(docs.filter(~is_held_out()))
    return docs.select(
        "doc_id", identify_language(model, "text").alias("found")
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("found.lang").alias("lang_pred"),
        "found.score",
    )


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate multi-line chunks across the corpus, keeping the first occurrence."""
    return remove_repeated_chunks(load(spark, data_dir))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination and summarise the matching items."""
    contamination = find_contamination(
        load(spark, data_dir), load(spark, data_dir, "benchmark"), slop=1
    )
    return contamination.documents.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "n_near_matches",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    groups = find_exact_duplicates(spark, table_path(data_dir, "documents"))
    return groups.withColumnRenamed("digest", "text_sha256")


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words across the corpus, keeping the first occurrence."""
    return remove_repeated_passages(load(spark, data_dir))
