"""Connected components of grid cells, as iterated DataFrame joins.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): every round is a
pair of aggregations and joins over edges, the number of rounds grows with the
logarithm of the component size, and each round's edges are checkpointed to
the cluster's shared checkpoint folder so lineage stays short and a lost
executor only repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    e = _both_ways(edges)
    m = e.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("m"))
    return (
        e.where(F.col("dst") > F.col("src"))
        .join(m, "src")
        .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    e = _both_ways(edges).where(F.col("dst") <= F.col("src"))
    m = e.groupBy("src").agg(F.min("dst").alias("m"))
    moved = e.join(m, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    own = m.select(F.col("src"), F.col("m").alias("dst"))
    return moved.unionByName(own).where(F.col("src") != F.col("dst")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node id of its component.

    ``nodes`` has column ``id``; ``edges`` has ``src`` and ``dst``. Returns
    ``id`` and ``component``. Rounds repeat until the edge set stops changing,
    which the large-star / small-star alternation is proven to reach.
    """
    current = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct().checkpoint(eager=True)
    current_count = current.count()
    while current_count > 0:
        nxt = _small_star(_large_star(current)).checkpoint(eager=True)
        nxt_count = nxt.count()
        # Both edge sets are distinct, so equal counts plus an empty difference mean equal sets.
        same = nxt_count == current_count and nxt.exceptAll(current).isEmpty()
        current, current_count = nxt, nxt_count
        if same:
            break
    # At convergence every non-root node has exactly one edge, to its component's smallest id.
    roots = current.groupBy("src").agg(F.min("dst").alias("component"))
    return nodes.select("id").distinct().join(roots, nodes["id"] == roots["src"], "left").select(
        "id", F.coalesce(F.col("component"), F.col("id")).alias("component")
    )


# Grid layout: cell_id = row * GRID_COLUMNS + column + 1.
GRID_COLUMNS = 100
GRID_ROWS = 100


def work_zone_districts(zones: DataFrame) -> DataFrame:
    """Connected groups of work cells sharing a grid edge, named by their smallest cell id."""
    n_cells = GRID_COLUMNS * GRID_ROWS
    # The work cells are materialised once: nodes, candidate edges and the final
    # join all read them, and recomputing would rescan the activity feed each time.
    work = zones.where(F.col("is_work_square") & F.col("square_id").between(1, n_cells)).select(
        F.col("square_id").cast("int").alias("id")
    ).distinct().checkpoint(eager=True)
    col = (F.col("id") - 1) % GRID_COLUMNS
    row = F.floor((F.col("id") - 1) / GRID_COLUMNS)
    east = F.when(col < GRID_COLUMNS - 1, F.col("id") + 1)
    north = F.when(row < GRID_ROWS - 1, F.col("id") + GRID_COLUMNS)
    candidates = work.select(F.col("id").alias("src"), F.explode(F.array_compact(F.array(east, north))).alias("dst"))
    edges = candidates.join(work.select(F.col("id").alias("dst")), "dst", "left_semi")
    comp = connected_components(work, edges).checkpoint(eager=True)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("district_size"))
    return comp.join(sizes, "component").select(
        F.col("id").alias("square_id"), F.col("component").cast("int").alias("district_id"), "district_size"
    )
