"""Detection of duplicate voter registrations by fuzzy matching and record linkage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, xxhash64

from tallyhouse.functions.text import normalise_name
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.near_matches import find_pairs_within_one_edit
from tallyhouse.operators.skew import split_hot_keys
from tallyhouse.plans.results.turnout import with_voted
from tallyhouse.session import materialize
from tallyhouse.sources import open_data

# Registrations with the same name and age are treated as one person if they match on any of these columns.
LINKAGE_COLUMNS = ("phone_number", "pincode")


def find_similar_entries(voters: DataFrame) -> DataFrame:
    """Return all pairs of registrations with the same postal code and age and names within edit distance 1."""
    pairs = find_pairs_within_one_edit(
        voters, "id", normalise_name("name"), block=["pincode", "age"]
    )
    return pairs.withColumnsRenamed({"low": "voter_id", "high": "other_voter_id"})


def cluster_entries(voters: DataFrame, votes: DataFrame) -> DataFrame:
    """Cluster linked registrations by connected component, adding each cluster's size and how many members voted."""
    members = connected_components(_build_edges(voters)).withColumnRenamed("node", "id")
    clusters = split_hot_keys(
        materialize(with_voted(members, votes)), ["component"]
    ).with_group_facts(
        cluster_id=F.min("id"), cluster_size=count("*"), entries_voted=count_if("voted")
    )
    return clusters.reunite().select(
        col("id").alias("voter_id"), "cluster_id", "cluster_size", "entries_voted"
    )


def _build_edges(voters: DataFrame) -> DataFrame:
    """Link each registration to the lowest id with the same linkage key, giving O(n) edges instead of O(n^2)."""
    normalised = voters.select(
        "id", normalise_name("name").alias("name"), "age", *LINKAGE_COLUMNS
    )
    linkage_keys = normalised.unpivot(
        ["id", "name", "age"], list(LINKAGE_COLUMNS), "detail", "value"
    ).dropna()
    matches = split_hot_keys(
        linkage_keys, ["value", "name", "age", "detail"]
    ).with_group_facts(neighbour=F.min("id"))
    edges = matches.reunite().filter(col("id") != col("neighbour"))
    return edges.select(
        xxhash64("name", "age").alias("region"), col("id").alias("node"), "neighbour"
    )


def similar_name_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of likely duplicate registrations: same postal code and age, and a near-identical name."""
    return find_similar_entries(open_data(spark, data_dir).table("voters"))


def duplicate_registration_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters of duplicate registrations, with the number of registrations in each that voted."""
    return cluster_entries(*open_data(spark, data_dir).tables("voters", "votes"))
