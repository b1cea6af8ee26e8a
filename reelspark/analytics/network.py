"""Credits graph analytics, using bipartite movie-person edges to avoid self-joining each cast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from reelspark.operators import graph
from reelspark.operators.joins import skew_join
from reelspark.sources.scratch import stage


def find_collaboration_groups(credits: DataFrame) -> DataFrame:
    """Return each person's connected component, labelled by its lowest ``movie_id``, and size."""
    credits = stage(credits.select("movie_id", "person"))
    people = stage(credits.groupBy("person").agg(F.min("movie_id").alias("node")))
    # Link each movie to the lowest movie ID of each of its people to get a movie-only graph.
    edges = (
        skew_join(credits, people, "person").select("movie_id", "node").toDF("a", "b")
    )
    memberships = skew_join(people, graph.connected_components(edges), "node", "left")
    memberships = memberships.withColumn("root", coalesce("root", "node"))
    groups = memberships.groupBy("root").agg(
        F.min("node").alias("group_id"), count("*").alias("n_people")
    )
    return skew_join(memberships, groups, "root").select(
        "person", "group_id", "n_people"
    )


def compute_people_pagerank(
    credits: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each person's PageRank over a fixed number of iterations, with initial ranks of 1.

    The graph is bipartite, so each side's ranks depend only on the other side's previous ranks.
    Each iteration therefore computes just one side, which halves the work.
    """
    credits = stage(credits.select("movie_id", "person"))
    node_cols = ("movie_id", "person") if iterations % 2 else ("person", "movie_id")
    degree = count("*")
    contributions = credits.groupBy(node_cols[0]).agg(
        (1 / degree).alias("value"), degree.alias("degree")
    )
    update_expr = (1 - damping + damping * F.sum("value")) / degree
    return graph.propagate_bipartite(
        credits, contributions, node_cols, update_expr, iterations
    ).select(
        "person",
        col("degree").alias("n_movies"),
        (col("value") * col("degree")).alias("influence"),
    )


def distance_to_people(
    movies: DataFrame, credits: DataFrame, people: DataFrame
) -> DataFrame:
    """Count shared-credit hops from each movie to the nearest movie crediting any of ``people``."""
    edges = stage(credits.select("movie_id", "person").toDF("node", "link"))
    sources = skew_join(
        edges, people.select(col("person").alias("link")), "link", "left_semi"
    )
    hops = graph.compute_shortest_hops(edges, sources).withColumnRenamed(
        "node", "movie_id"
    )
    return movies.select("movie_id").join(hops, "movie_id", "left")
