"""A positional inverted index with phrase search, using only built-in Spark functions.

Each task writes a segment for its own documents, with postings sorted by term. Building the index
needs no shuffle, and the posting list of a very common term is spread across all segments. Term ids
are 64-bit hashes, so the segments do not need a shared dictionary either.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_remove,
    asc_nulls_first,
    col,
    count,
    explode,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    split,
    xxhash64,
)

from ridelake.llm.corpus import lower_ascii, filter_by_ids
from ridelake.llm.skew import lookup_join
from ridelake.llm.tables import MaterializedTable, Workspace
from ridelake.relational import broadcast_if_small

# All ASCII characters except digits and lowercase letters.
_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Sentinel term indexed after a document's last word, so its position is the document's length.
_END_MARKER = ""
_POSTING_SCHEMA = "term long, doc_id long, position int"
# With dictionary encoding disabled, Parquet v2 delta-encodes integers.
_DELTA_ENCODING_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
}


def index_terms(text: Column) -> Column:
    """Split a text into words, lowercasing ASCII letters only."""
    return array_remove(split(lower_ascii(text), _SEPARATOR_PATTERN), "")


def _explode_terms(df: DataFrame, terms: Column, position_col: str) -> DataFrame:
    """Explode terms into rows with the hash in ``term`` and 0-based index in ``position_col``."""
    exploded = df.select("*", posexplode(terms).alias(position_col, "term"))
    return exploded.withColumn("term", xxhash64("term"))


class PositionalIndex:
    """An inverted index backed by the ``term, doc_id, position`` postings stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.postings = spark.read.schema(_POSTING_SCHEMA).parquet(path)

    @classmethod
    def build(cls, texts: DataFrame, path: str) -> "PositionalIndex":
        """Index every word of ``doc_id, text`` rows into a new directory at ``path``."""
        terms = array_append(index_terms(col("text")), _END_MARKER)
        postings = _explode_terms(texts, terms, "position").select(
            "term", "doc_id", "position"
        )
        segments = postings.sortWithinPartitions("term")
        segments.write.options(**_DELTA_ENCODING_OPTIONS).parquet(
            path, compression="zstd"
        )
        return cls(texts.sparkSession, path)

    def lengths(self) -> DataFrame:
        """Return ``doc_id`` and ``n_words`` for every indexed document."""
        end_markers = self.postings.filter(col("term") == xxhash64(lit(_END_MARKER)))
        return end_markers.select(
            "doc_id", col("position").cast("long").alias("n_words")
        )

    def search(
        self, phrases: DataFrame, workspace: Workspace, slop: int = 0
    ) -> DataFrame:
        """Match ``phrase_id, terms`` rows, returning ``phrase_id, doc_id, start, length, distance``.

        Each occurrence of a phrase's rarest term gives a candidate ``start``. It matches if every
        other term is within ``slop`` of its expected position. ``distance`` is the largest such
        deviation, so it is 0 for an exact match. The result depends on tables in ``workspace``.
        """
        ranked_terms, vocabulary = self._rank_by_rarity(phrases, workspace)
        rarest_two = ranked_terms.rows.filter("rarity <= 2")
        rare_terms = workspace.table(rarest_two.select("term").distinct(), "rare-terms")
        rare_postings = workspace.table(
            self._postings_of(rare_terms), "rare-postings"
        ).rows

        def join_phrase_terms(starts: DataFrame) -> DataFrame:
            return lookup_join(starts, ranked_terms, "phrase_id", ["doc_id", "start"])

        anchors = lookup_join(
            rare_postings, ranked_terms, "term", ["doc_id", "position"]
        ).filter("rarity = 1")
        start = (col("position") - col("offset")).alias("start")
        starts = anchors.select("phrase_id", "doc_id", start)
        # The second-rarest term prunes nearly all starts before common terms' postings are joined.
        second_rarest = join_phrase_terms(starts).filter("rarity = least(length, 2)")
        candidates = (
            _intersect_postings(second_rarest, rare_postings, slop)
            .select("phrase_id", "doc_id", "start")
            .distinct()
        )
        candidates = workspace.table(candidates, "likely-starts").rows

        candidate_doc_ids = workspace.table(
            candidates.select("doc_id").distinct(), "suspects"
        )
        candidate_postings = filter_by_ids(
            self._postings_of(vocabulary), candidate_doc_ids
        )
        match_cols = ["phrase_id", "doc_id", "start", "length"]
        return (
            _intersect_postings(join_phrase_terms(candidates), candidate_postings, slop)
            .groupBy(*match_cols, "offset")
            .agg(F.min(F.abs("shift")).alias("distance"))
            .groupBy(*match_cols)
            .agg(F.max("distance").alias("distance"), count("*").alias("found"))
            .filter(col("found") == col("length"))
            .drop("found")
        )

    def _postings_of(self, terms: MaterializedTable) -> DataFrame:
        return lookup_join(self.postings, terms, "term", ["doc_id", "position"], "semi")

    def _rank_by_rarity(
        self, phrases: DataFrame, workspace: Workspace
    ) -> tuple[MaterializedTable, MaterializedTable]:
        """Return each phrase's terms ranked by ``rarity`` (1 is rarest), and the distinct terms."""
        phrases_with_length = phrases.select(
            "phrase_id", "terms", size("terms").alias("length")
        )
        terms = _explode_terms(phrases_with_length, col("terms"), "offset").drop(
            "terms"
        )
        vocabulary = workspace.table(terms.select("term").distinct(), "vocabulary")
        frequencies = self._postings_of(vocabulary).groupBy("term").count()
        # A term missing from the corpus has a null count and ranks first, pruning its phrase early.
        rarity_window = Window.partitionBy("phrase_id").orderBy(
            asc_nulls_first("count"), "offset"
        )
        ranked_terms = terms.join(
            broadcast_if_small(frequencies, vocabulary.count), "term", "left"
        )
        ranked_terms = ranked_terms.withColumn(
            "rarity", row_number().over(rarity_window)
        ).drop("count")
        return workspace.table(ranked_terms, "ranked-terms"), vocabulary


def _intersect_postings(
    query_terms: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Return query terms found at ``start + offset + shift`` for each ``shift`` within ``slop``."""
    shifted = query_terms.withColumn("shift", explode(sequence(lit(-slop), lit(slop))))
    with_position = shifted.withColumn(
        "position", col("start") + col("offset") + col("shift")
    )
    return with_position.join(postings, ["doc_id", "position", "term"], "semi")
