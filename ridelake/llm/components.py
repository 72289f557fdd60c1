"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, least, struct, when

from ridelake.llm.skew import with_group_totals
from ridelake.llm.tables import Workspace


def connected_components(input_edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its root ``component``.

    The root is the smallest reachable node. Each iteration is materialized in ``workspace``, and
    the number of iterations grows logarithmically with component size. The edges of high-degree
    nodes are distributed across tasks. Self-loops are ignored.
    """
    node = col("node")
    neighbour = col("other")
    min_neighbour = col("least")

    def with_min_neighbour(edges: DataFrame) -> DataFrame:
        return with_group_totals(edges, ["node"], ["other"], least=(F.min, neighbour))

    edges = input_edges.toDF("node", "other").filter(node != neighbour)
    while True:
        reverse = struct(neighbour.alias("node"), node.alias("other"))
        undirected = edges.select(
            inline(array(struct(node, neighbour), reverse))
        ).distinct()
        adjacency = workspace.table(with_min_neighbour(undirected), "neighbours").rows
        # Converged to a star forest when any node with a smaller neighbour has only that neighbour.
        if adjacency.filter(
            (min_neighbour < node) & (neighbour != min_neighbour)
        ).isEmpty():
            return adjacency.filter(neighbour < node).select(
                node, neighbour.alias("component")
            )
        large_stars = adjacency.filter(neighbour > node).select(
            neighbour, least(min_neighbour, node)
        )
        small_stars = with_min_neighbour(large_stars.toDF("node", "other"))
        edges = small_stars.select(
            when(neighbour == min_neighbour, node).otherwise(neighbour), min_neighbour
        )
        edges = edges.toDF("node", "other")
