"""Artist collaboration graph: nodes are catalog artists, and each track that credits two of them adds an edge."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetable.operators import graph
from tunetable.operators.cooccurrence import count_partners
from tunetable.sources.scratch import materialize
from tunetable.sources.tables import Catalog


def _get_artist_nodes(catalog: Catalog) -> DataFrame:
    return catalog.artists.selectExpr("id AS item")


def _get_credits(catalog: Catalog) -> DataFrame:
    credits = catalog.track_artists.selectExpr("artist_id AS item", "track_id AS group")
    return materialize(
        credits.join(_get_artist_nodes(catalog), "item", "left_semi").distinct()
    )


def find_collaboration_groups(catalog: Catalog) -> DataFrame:
    """Return each artist's connected component and number of direct collaborators."""
    credits = _get_credits(catalog)
    components = graph.connected_components(
        graph.build_star_edges(credits)
    ).withColumnRenamed("node", "item")
    return (
        _get_artist_nodes(catalog)
        .join(components, "item", "left")
        .join(count_partners(credits), "item", "left")
        .selectExpr(
            "item AS artist_id",
            "coalesce(component, item) AS group_id",
            "coalesce(component_size, 1) AS group_size",
            "coalesce(partners, 0) AS collaborators",
        )
    )


def compute_artist_influence(
    catalog: Catalog, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each artist's PageRank, with edges weighted by shared track count. The scores sum to 1."""
    scores = graph.pagerank(
        _get_artist_nodes(catalog), _get_credits(catalog), iterations, damping
    )
    return scores.selectExpr(
        "item AS artist_id", "score AS influence", "weight AS link_weight"
    )


def compute_collaboration_distances(catalog: Catalog) -> DataFrame:
    """Return each artist's hop count and predecessor on a shortest path from the most followed artist."""
    source = (
        catalog.artists.orderBy(F.desc_nulls_last("followers"), "id")
        .limit(1)
        .selectExpr("id AS item")
    )
    paths = graph.compute_shortest_paths(_get_credits(catalog), source)
    return (
        _get_artist_nodes(catalog)
        .join(paths, "item", "left")
        .selectExpr("item AS artist_id", "hops", "via AS via_id")
    )
