"""Exact Jaccard similarity self-join using prefix filtering with multiple global orderings.

Following Rong et al. (2013), documents are bucketed by each token of their prefix under the primary
ordering. A candidate pair must also share a prefix token under every secondary ordering. Only pairs
that pass all filters are verified against the actual words. Documents with identical shingle sets
are collapsed to one representative, and large buckets are processed in tiles.

Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than the shingle size forms
a single shingle. Null or blank text has no shingles and matches nothing. The similarity threshold
is inclusive. Rows with a null id are dropped, and the rest are deduplicated by id, keeping the
maximum text. Empty input produces an empty result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ridelake.llm.blocks import map_documents
from ridelake.llm.components import connected_components
from ridelake.llm.corpus import select_unique_texts, filter_by_ids, exclude_ids
from ridelake.llm.shingles import (
    PARITY_WORDS,
    SimilarityConfig,
    with_secondary_prefixes,
    compute_primary_prefixes,
    learn_orders,
)
from ridelake.llm.skew import find_duplicate_key_rows, salted_join, with_group_totals
from ridelake.llm.tables import MaterializedTable, Workspace, materialize_for_session
from ridelake.relational import create_local_df

# Rows in buckets above this size include a parity bitmap, which prunes most pairs during the join.
_LARGE_BUCKET_THRESHOLD = 16
_EDGE_SCHEMA = "low long, high long, n_shared long, n_union long"


@dataclass(frozen=True)
class FilterConfig:
    """Performance settings for the join. They never affect its result.

    Shingle frequencies are tracked in ``frequency_cells`` counters, with one copy per task. More
    counters help distinguish rarer boilerplate. Each tile compares about ``tile_rows`` by
    ``tile_rows`` bucket members.
    """

    orders: int = 3
    frequency_cells: int = 2**22
    tile_rows: int = 512

    def __post_init__(self):
        if self.orders < 2 or min(self.frequency_cells, self.tile_rows) < 1:
            raise ValueError(
                f"at least two orders, and positive sizes, are needed: {self}"
            )


class JaccardJoinResult(NamedTuple):
    """The full join result, omitting pairs of documents with identical shingle sets.

    ``members`` has ``doc_id``, ``n_shingles`` and ``representative_id``, the minimum id with the
    same set. ``links`` has each similar pair of representatives: ``low, high, n_shared, n_union``.
    """

    members: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    filtering: FilterConfig = FilterConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> JaccardJoinResult:
    """Find all similar pairs of distinct shingle sets. Output is quadratic in cluster size."""
    with Workspace(docs.sparkSession, "jaccard-join") as workspace:
        tables = _JoinTables(
            select_unique_texts(docs, id_col, text_col),
            similarity,
            filtering,
            workspace,
        )
        empty_components = create_local_df(
            docs.sparkSession, [], "node long, component long"
        )
        edges = tables.links_among(
            workspace.table(tables.pairs_across(empty_components), "pairs")
        )
        members = tables.members.toDF("doc_id", "n_shingles", "representative_id")
        return JaccardJoinResult(
            materialize_for_session(members, "sets").rows,
            materialize_for_session(edges.rows, "links").rows,
        )


def jaccard_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    filtering: FilterConfig = FilterConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (minimum reachable id) per document.

    Computes the connected components of ``jaccard_join`` without comparing documents that are
    already connected. Bucket members are first compared with the bucket's most central member,
    which connects most of a near-duplicate cluster with one comparison each. The remaining
    cross-component pairs are then compared.
    """
    with Workspace(docs.sparkSession, "jaccard-join") as workspace:
        tables = _JoinTables(
            select_unique_texts(docs, id_col, text_col),
            similarity,
            filtering,
            workspace,
        )
        centre_pairs = workspace.table(tables.pairs_with_centres(), "central-pairs")
        components = connected_components(
            tables.links_among(centre_pairs).rows.select("low", "high"), workspace
        )
        remaining_pairs = tables.pairs_across(components).join(
            centre_pairs.rows, ["low", "high"], "anti"
        )
        cross_edges = tables.links_among(
            workspace.table(remaining_pairs, "remaining-pairs")
        )
        if cross_edges.count:
            components = connected_components(
                components.union(cross_edges.rows.select("low", "high")), workspace
            )
        result = salted_join(
            tables.members, components, ["node"], ["doc_id"], "left"
        ).select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("component", "node").alias("component_id"),
        )
        return materialize_for_session(result, "jaccard-components").rows


class _JoinTables:
    """Intermediate join tables. ``members`` maps documents to set ``size`` and graph ``node``."""

    def __init__(
        self,
        texts: DataFrame,
        similarity: SimilarityConfig,
        filtering: FilterConfig,
        workspace: Workspace,
    ):
        self._similarity = similarity
        self._filtering = filtering
        self._work = workspace
        orderings = learn_orders(texts, similarity, filtering.frequency_cells)
        shingle_sets = workspace.table(
            compute_primary_prefixes(texts, similarity, orderings), "sets"
        ).rows
        with_min_id = with_group_totals(
            shingle_sets, ["digest"], ["doc_id"], least=(F.min, "doc_id")
        )
        node = when(col("size") > 0, col("least")).otherwise(col("doc_id"))
        self.members = workspace.table(
            with_min_id.select("doc_id", "size", node.alias("node")), "nodes"
        ).rows
        self._postings = workspace.table(
            self._shared_postings(shingle_sets), "postings"
        ).rows
        ids = workspace.table(
            self._postings.select("entry.doc_id").distinct(), "contested-ids"
        )
        candidate_docs = with_secondary_prefixes(
            filter_by_ids(texts, ids), similarity, orderings, filtering.orders - 1
        )
        self._contested = workspace.table(candidate_docs, "contested").rows

    def pairs_with_centres(self) -> DataFrame:
        """Pair each member with its bucket's most central one, usually shared across a cluster."""
        centre = F.max(struct("centrality", "entry"))["entry"]
        centres = self._postings.groupBy("token").agg(centre.alias("rival"))
        return self._plausible_pairs(
            salted_join(self._postings, centres, ["token"], ["entry"])
        )

    def pairs_across(self, components: DataFrame) -> DataFrame:
        """Return the candidate pairs that share a bucket but belong to different components.

        At least one side of each pair is outside the bucket's largest component, so only those
        minority members are joined to the full bucket.
        """
        members = self._work.table(
            self._in_mixed_buckets(components), "mixed-buckets"
        ).rows
        minority = members.filter(col("group") != col("main"))

        def count_tiles(count_col: str) -> Column:
            return ceil(col(count_col) / self._filtering.tile_rows)

        def assign_tile(count_col: str) -> Column:
            return pmod(xxhash64("entry"), count_tiles(count_col))

        def explode_tiles(count_col: str) -> Column:
            return explode(sequence(lit(0), count_tiles(count_col) - 1))

        join_keys = ["token", "tile_row", "tile_column"]
        member_cols = ["entry", "group", "parity"]
        left = minority.select(
            "token", assign_tile("strays"), explode_tiles("members"), *member_cols
        )
        right = members.select(
            "token", explode_tiles("strays"), assign_tile("members"), *member_cols
        )
        # Force a sort-merge join so that the shuffle distributes a bucket's tiles across tasks.
        hinted_right = right.toDF(
            *join_keys, "rival", "rival_group", "rival_parity"
        ).hint("merge")
        joined = left.toDF(*join_keys, *member_cols).join(hinted_right, join_keys)
        cross_pairs = joined.filter(col("group") != col("rival_group"))
        return self._plausible_pairs(
            cross_pairs, least_difference=zeroifnull(_hamming_distance())
        )

    def links_among(self, pairs: MaterializedTable) -> MaterializedTable:
        """Apply the secondary prefix filters to the pairs, then verify their exact similarity."""
        if pairs.count:
            left = col("prefixes")
            right = col("other")
            num_secondary = self._filtering.orders - 1
            all_overlap = reduce(
                and_, (arrays_overlap(left[i], right[i]) for i in range(num_secondary))
            )
            candidates = self._with_both(pairs, "prefixes").filter(all_overlap)
            pairs = self._work.table(candidates.select("low", "high"), "candidates")
        if not pairs.count:
            return MaterializedTable(
                create_local_df(pairs.rows.sparkSession, [], _EDGE_SCHEMA), 0
            )
        edges = _exactly_similar(self._with_both(pairs, "text"), self._similarity)
        return self._work.table(edges, "links")

    def _shared_postings(self, shingle_sets: DataFrame) -> DataFrame:
        """Return one posting per distinct set and prefix token shared with another set's prefix."""
        duplicate_ids = self.members.filter(col("node") != col("doc_id")).select(
            "doc_id"
        )
        postings = exclude_ids(
            shingle_sets, self._work.table(duplicate_ids, "copies")
        ).select("doc_id", "size", posexplode("prefix").alias("position", "token"))
        return find_duplicate_key_rows(
            postings, "token", ["doc_id"], self._work
        ).select(
            "token",
            struct("doc_id", "size", "position").alias("entry"),
            F.sum("members").over(Window.partitionBy("doc_id")).alias("centrality"),
            (col("members") > _LARGE_BUCKET_THRESHOLD).alias("crowded"),
        )

    def _in_mixed_buckets(self, components: DataFrame) -> DataFrame:
        """Return the postings in multi-component buckets, with their component as ``group``."""
        node = col("entry.doc_id")
        group = coalesce("component", "node").alias("group")
        postings = self._postings.withColumn("node", node).join(
            components, "node", "left"
        )
        postings = postings.select("token", "entry", group, "node", "crowded")
        buckets = self._work.table(_bucket_sizes(postings), "buckets").rows
        parities = self._contested.select(col("doc_id").alias("node"), "parity")
        postings = postings.join(parities, "node").select(
            "token",
            "entry",
            "group",
            when(col("crowded"), col("parity")).alias("parity"),
        )
        mixed_buckets = buckets.filter("strays > 0")
        return salted_join(postings, mixed_buckets, ["token"], ["entry"], sizes=buckets)

    def _plausible_pairs(
        self, candidates: DataFrame, least_difference: Column | int = 0
    ) -> DataFrame:
        """Return the distinct ``entry``/``rival`` id pairs that pass the positional filter.

        A similar pair always passes in the bucket of its first common token. ``least_difference``
        is a lower bound on the size of the symmetric difference of the two shingle sets.
        """
        numerator, denominator = self._similarity.ratio
        a, b = col("entry"), col("rival")
        max_overlap = least(a["size"] - a["position"], b["size"] - b["position"])
        ids = (a["doc_id"], b["doc_id"])
        total_size = a["size"] + b["size"]
        return (
            candidates.filter(ids[0] != ids[1])
            .filter((numerator + denominator) * max_overlap >= numerator * total_size)
            .filter(
                (denominator - numerator) * total_size
                >= (numerator + denominator) * least_difference
            )
            .select(least(*ids).alias("low"), greatest(*ids).alias("high"))
            .distinct()
        )

    def _with_both(self, pairs: MaterializedTable, column: str) -> DataFrame:
        """Join ``column`` onto each pair, unrenamed for ``high`` and as ``other`` for ``low``."""
        ids = pairs.rows.select(
            explode(array("low", "high")).alias("doc_id")
        ).distinct()
        values = filter_by_ids(
            self._contested.select("doc_id", column), self._work.table(ids, "ids")
        )
        joined = pairs.rows
        for join_key, output_col in (("low", "other"), ("high", column)):
            key_counts = pairs.rows.groupBy(join_key).agg(count("*").alias("members"))
            lookup = values.toDF(join_key, output_col)
            joined = salted_join(
                joined, lookup, [join_key], ["low", "high"], sizes=key_counts
            )
        return joined.select("low", "high", column, "other")


def _hamming_distance() -> Column:
    left = col("parity")
    right = col("rival_parity")
    return sum(
        bit_count(left[i].bitwiseXOR(right[i])).cast("long")
        for i in range(PARITY_WORDS)
    )


def _bucket_sizes(postings: DataFrame) -> DataFrame:
    """Return each bucket's size, largest group (``main``) and count outside it (``strays``)."""
    return (
        postings.groupBy("token", "group")
        .count()
        .groupBy("token")
        .agg(
            F.sum("count").alias("members"),
            (F.sum("count") - F.max("count")).alias("strays"),
            F.max(struct("count", "group"))["group"].alias("main"),
        )
    )


def _exactly_similar(pairs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    numerator, denominator = similarity.ratio

    def verify_pair(
        low_id: int, high_id: int, text: str, other_text: str
    ) -> Iterator[tuple]:
        shingles = similarity.shingles(text)
        other_shingles = similarity.shingles(other_text)
        n_shared = len(shingles & other_shingles)
        n_union = len(shingles) + len(other_shingles) - n_shared
        if denominator * n_shared >= numerator * n_union:
            yield low_id, high_id, n_shared, n_union

    return map_documents(pairs, verify_pair, _EDGE_SCHEMA)
