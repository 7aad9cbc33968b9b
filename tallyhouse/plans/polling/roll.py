"""Paginate the electoral roll and build the candidate list for each constituency."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    call_function,
    col,
    collect_list,
    count,
    lit,
    sort_array,
)

from tallyhouse.operators.ordering import with_row_number
from tallyhouse.operators.skew import look_up
from tallyhouse.sources import open_data

PAGE_SIZE = 20


def roll_size(voters: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return a single row with the counts of voters, full pages and leftover voters."""
    voter_count = count("*")
    return voters.agg(
        voter_count.alias("voter_count"),
        _full_pages(voter_count, page_size).alias("full_pages"),
        (voter_count % page_size).alias("leftover_voters"),
    )


def with_page(voters: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Add ``page_number``, ``line_number`` and ``on_full_page``. Numbering is one-based and ordered by ``id``."""
    row_offset = col("_number") - 1
    page_number = _full_pages(row_offset, page_size) + 1
    return with_row_number(voters, "_number", "id").select(
        *voters.columns,
        page_number.alias("page_number"),
        (row_offset % page_size + 1).cast("int").alias("line_number"),
        (page_number * page_size <= voters.agg(count("*")).scalar()).alias(
            "on_full_page"
        ),
    )


def fetch_page(
    voters: DataFrame, page_number: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the voters on one page. Only IDs are sorted, and the cost is independent of the page number."""
    page_rows = with_page(voters.select("id"), page_size).filter(
        col("page_number") == page_number
    )
    return voters.join(page_rows.select("id", "line_number"), "id").orderBy(
        "line_number"
    )


def candidate_lists(candidates: DataFrame) -> DataFrame:
    """Return each constituency's ``candidate_ids`` in ascending order, including candidates without a party."""
    assigned_candidates = candidates.filter(col("constituency_id").isNotNull())
    return assigned_candidates.groupBy("constituency_id").agg(
        sort_array(collect_list("id")).alias("candidate_ids")
    )


def lists_with_voter_counts(candidates: DataFrame, voters: DataFrame) -> DataFrame:
    """Return each constituency's candidate list with its candidate and voter counts."""
    voter_counts = voters.groupBy("constituency_id").agg(
        count("*").alias("voter_count")
    )
    lists = candidate_lists(candidates).withColumn(
        "candidate_count", array_size("candidate_ids").cast("bigint")
    )
    return lists.join(voter_counts, "constituency_id", "left").fillna(
        {"voter_count": 0}
    )


def lists_per_page(
    voters: DataFrame, candidates: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the candidate list and voter count for each constituency on each page."""
    paged_voters = with_page(voters.select("id", "constituency_id"), page_size)
    voter_counts = paged_voters.groupBy("page_number", "constituency_id").agg(
        count("*").alias("voter_count")
    )
    with_candidates = look_up(
        voter_counts, candidate_lists(candidates), ["constituency_id"], "inner"
    )
    return with_candidates.select(*voter_counts.columns, "candidate_ids")


def voters_without_list(voters: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return voters who cannot be issued a ballot because their constituency is null or has no candidates."""
    contested = candidates.select("constituency_id").distinct()
    return look_up(
        voters, contested, ["constituency_id"], "left_anti", rereadable=True
    ).select("id", "constituency_id")


def _full_pages(voter_count: Column, page_size: int) -> Column:
    if page_size < 1:
        raise ValueError(f"a page holds at least one voter, not {page_size}")
    return call_function("div", voter_count, lit(page_size))


def roll_size_and_pages(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the number of voters and full pages in the roll."""
    return roll_size(open_data(spark, data_dir).table("voters"), page_size)


def voter_pages(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the page and line number of every voter on the roll."""
    return with_page(
        open_data(spark, data_dir).table("voters").select("id", "constituency_id"),
        page_size,
    )


def voters_on_page(
    spark: SparkSession, data_dir: str, page_number: int = 1, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the voters on one page of the roll, with their line numbers."""
    return fetch_page(
        open_data(spark, data_dir).table("voters"), page_number, page_size
    )


def page_candidate_lists(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the candidate lists needed for each page of the roll."""
    return lists_per_page(
        *open_data(spark, data_dir).tables("voters", "candidates"), page_size
    )


def candidates_by_constituency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each constituency's candidate list and voter count."""
    return lists_with_voter_counts(
        *open_data(spark, data_dir).tables("candidates", "voters")
    )


def voters_without_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return voters whose constituency has no candidates."""
    return voters_without_list(
        *open_data(spark, data_dir).tables("voters", "candidates")
    )
