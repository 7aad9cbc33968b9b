"""Polling-day time series of party votes and seats, computed from the vote ledger."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, stack, struct

from tallyhouse.functions.numbers import descending_sort_key
from tallyhouse.functions.times import HOUR, QUARTER_HOUR, period_start
from tallyhouse.operators.periods import running_totals
from tallyhouse.plans.counting.lookup import read_lookup
from tallyhouse.sources import open_data


def running_party_votes(votes: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return each party's vote count, running total and running share for every 15-minute slot that has votes."""
    slot_start = period_start(col("voting_time"), QUARTER_HOUR).alias("slot_start")
    counts = votes.groupBy("candidate_id", slot_start).agg(
        count("*").alias("slot_votes")
    )
    counts_with_party = counts.join(lookup, "candidate_id").select(
        "slot_start", "party_name", "slot_votes"
    )
    totals = running_totals(
        counts_with_party, "running_votes", "party_name", "slot_start", "slot_votes"
    )
    fraction = col("running_votes") / F.sum("running_votes").over(
        Window.partitionBy("slot_start")
    )
    return totals.select(
        *counts_with_party.columns, "running_votes", fraction.alias("running_fraction")
    )


def hourly_seats(votes: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count the constituencies each party led at the end of every hour that has votes.

    Running totals never decrease, so a constituency's leader is the candidate with the highest total seen so far.
    Each hour emits a +1 delta for the leading party and a -1 delta for the previous one, which avoids
    forward-filling candidates or constituencies over hours in which they received no votes.
    """
    hour_end = period_start(col("voting_time").cast("bigint") + HOUR, HOUR).alias(
        "hour_end"
    )
    hourly = (
        votes.groupBy("candidate_id", hour_end)
        .agg(count("*").alias("votes"))
        .join(lookup, "candidate_id")
    )
    totals = hourly.withColumn(
        "votes",
        F.sum("votes").over(Window.partitionBy("candidate_id").orderBy("hour_end")),
    )

    seat_window = Window.partitionBy("constituency_id").orderBy("hour_end")
    leaders = (
        totals.groupBy("constituency_id", "hour_end")
        .agg(
            F.min(
                struct(descending_sort_key("votes"), "candidate_id", "party_name")
            ).alias("best")
        )
        .withColumn("holder", F.min("best").over(seat_window)["party_name"])
        .withColumn("former_holder", lag("holder").over(seat_window))
    )
    delta_cols = stack(lit(2), "holder", lit(1), "former_holder", lit(-1)).alias(
        "party_name", "gained"
    )
    seat_deltas = leaders.select("hour_end", delta_cols).dropna(subset="party_name")
    seat_totals = running_totals(
        seat_deltas, "seats_led", "party_name", "hour_end", "gained"
    )
    return seat_totals.filter(col("seats_led") > 0).select(
        "hour_end", "party_name", "seats_led"
    )


def party_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each party's votes and running share over polling day, in 15-minute slots."""
    source = open_data(spark, data_dir)
    return running_party_votes(source.table("votes"), read_lookup(source))


def seats_led_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of constituencies each party led at the end of every hour."""
    source = open_data(spark, data_dir)
    return hourly_seats(source.table("votes"), read_lookup(source))
