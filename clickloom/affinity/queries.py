"""Product affinity queries over a shop's data directory. Job output is written to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.affinity import in_session, jobs, lift, neighbours, similarity
from clickloom.plans.scratch import materialize, scratch_path
from clickloom.sources.shop import DELIVERIES, EVENTS


def user_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event counts and latest timestamp of each user-product interaction."""
    return lift.interaction_strengths(EVENTS.read(spark, data_dir))


def product_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's user count and its share of all engaged users."""
    return lift.product_support(
        lift.distinct_interactions(EVENTS.read(spark, data_dir))
    )


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who interacted with both products of each pair."""
    return lift.pair_counts(
        materialize(lift.distinct_interactions(EVENTS.read(spark, data_dir)))
    )


def product_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product pair table, sorted by descending lift."""
    return jobs.build_product_pairs(
        spark, EVENTS.path(data_dir), scratch_path(spark, "pairs")
    ).table


def updated_product_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product pair table after applying late deliveries to the stored counts."""
    output_paths = scratch_path(spark, "pair-counts"), scratch_path(spark, "pairs")
    return jobs.update_product_pairs(
        spark, EVENTS.path(data_dir), DELIVERIES.path(data_dir), *output_paths
    ).table


def category_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift for category pairs that share users."""
    return lift.category_lift(EVENTS.read(spark, data_dir))


def session_basket_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence and lift for product pairs that co-occur in a session."""
    return in_session.session_basket_lift(EVENTS.read(spark, data_dir))


def viewed_then_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions in which one product was viewed and another bought afterwards."""
    return in_session.viewed_then_bought(EVENTS.read(spark, data_dir))


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank on the graph of product view transitions."""
    return in_session.product_pagerank(EVENTS.read(spark, data_dir))


def related_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup table of each product's ten most related products."""
    return jobs.build_related_products(
        spark, EVENTS.path(data_dir), scratch_path(spark, "related")
    ).table


def neighbour_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten unseen products per user from the neighbours of the user's products."""
    return neighbours.recommend_from_neighbours(EVENTS.read(spark, data_dir))


def purchase_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products bought by at least three users."""
    return neighbours.purchase_bundles(EVENTS.read(spark, data_dir))


def product_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the strong-lift product graph."""
    return neighbours.product_components(
        neighbours.strong_lift_edges(EVENTS.read(spark, data_dir))
    )


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the strong-lift product graph."""
    return neighbours.product_communities(
        neighbours.strong_lift_edges(EVENTS.read(spark, data_dir))
    )


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs whose user sets have a high Jaccard similarity."""
    return similarity.similar_products(EVENTS.read(spark, data_dir))
