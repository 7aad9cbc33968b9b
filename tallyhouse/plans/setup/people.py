"""Extraction of candidate and voter records from logged person service responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from tallyhouse.functions.text import full_name
from tallyhouse.sources import open_data

STATUS_OK = 200


def extract_people(feed: DataFrame) -> DataFrame:
    """Flatten successful responses into one row per person, with both candidate and voter columns.

    Responses logged more than once are deduplicated. The duplicates are identical, so only scalar columns are used
    as the deduplication key, which lets a filter on ``person_kind`` be pushed down to the scan.
    """
    response_cols = ["response_id", "person_kind", "constituency_id"]
    responses = feed.filter(col("status_code") == STATUS_OK).dropDuplicates(
        response_cols
    )
    person = col("person")
    return responses.select(
        *response_cols, posexplode("results").alias("index", "person")
    ).select(
        "response_id",
        (col("index") + 1).alias("person_no"),
        "person_kind",
        "constituency_id",
        full_name(
            *(person["name"][field] for field in ("title", "first", "last"))
        ).alias("name"),
        person["gender"].alias("gender"),
        person["dob"]["age"].alias("age"),
        person["location"]["city"].alias("city"),
        person["location"]["state"].alias("state"),
        person["location"]["postcode"].cast("string").alias("pincode"),
        person["phone"].alias("phone_number"),
        person["picture"]["large"].alias("photo_url"),
    )


def failed_responses(feed: DataFrame) -> DataFrame:
    """Return the distinct non-200 responses, whose requests need to be retried."""
    return feed.filter(col("status_code") != STATUS_OK).drop("results").distinct()


def flatten_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the person service's nested responses into one row per person."""
    return extract_people(open_data(spark, data_dir).table("person_feed"))
