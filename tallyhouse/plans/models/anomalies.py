"""Score hourly polling activity for anomalies and rank the results for audit review.

Each (constituency, hour) cell is compared with a baseline derived from the other hours and constituencies:

- ``turnout``: electors casting their first recorded vote, compared with the national rate for that hour;
- ``pace``: distinct ballots, compared with the constituency's daily total under the national hourly distribution;
- ``resends``: duplicate ballot messages, compared with the typical duplicate rate;
- ``party_mix``: votes by party, compared with the constituency's full-day distribution;
- ``national_dip``: the national ballot count, compared with earlier and later hours to detect a nationwide outage.

Each measure is first normalized by its sampling noise, so constituencies of different sizes are comparable.
The first four are then converted to robust z-scores using the median and interquartile range over all hours.
"""

from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    cbrt,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    explode,
    greatest,
    least,
    lit,
    ln,
    nullifzero,
    percentile,
    percentile_approx,
    sqrt,
    struct,
    timestamp_seconds,
    transform,
    try_divide,
    unix_seconds,
    when,
)

from tallyhouse.functions.times import DAY, HOUR, period_start
from tallyhouse.operators.messages import VOTE_FIELDS, decode_ballots
from tallyhouse.operators.ordering import with_row_number
from tallyhouse.plans.counting.lookup import get_candidacies
from tallyhouse.session import materialize
from tallyhouse.sources import open_data

MEASURES = ("turnout", "pace", "resends", "party_mix", "national_dip")

# Only the upper tail is anomalous: unusually few resends or an unusually stable party mix are not a concern.
_ONE_SIDED_MEASURES = ("resends", "party_mix")

# The interquartile range of a standard normal distribution.
_NORMAL_IQR = 1.349

# Expected ballot count of a normal quiet hour, as a fraction of the smaller of the peaks before and after it.
_BASELINE_DIP_RATIO = 1 / 3

_CELL_KEY = ("constituency_id", "hour_start")
_COUNT_COLUMNS = ("ballots", "resends", "first_votes")


def score_polling_hours(
    messages: DataFrame,
    votes: DataFrame,
    voters: DataFrame,
    candidates: DataFrame,
    polling_hours: range | None = None,
) -> DataFrame:
    """Return one row per constituency and hour, with a ``<measure>_z`` per measure and a combined ``score``.

    ``review_rank`` 1 is the most anomalous row, and ``main_reason`` is the measure with the largest absolute z-score.

    ``polling_hours`` holds the start of each hour in epoch seconds. Every constituency with electors and candidates
    gets a row for each of these hours, even if no ballots were cast. The default range spans the first to the last
    ballot of the busiest UTC day. Ballots outside the range are also scored.
    """
    enrolled_voters = voters.dropna(subset="constituency_id")
    elector_counts = materialize(
        _count_electors_with_candidates(enrolled_voters, candidates)
    )
    counts = materialize(_hourly_counts(messages, votes, enrolled_voters))
    hour_starts = (
        _hours_of_busiest_day(counts, elector_counts)
        if polling_hours is None
        else polling_hours
    )
    hours = transform(lit(list(hour_starts)).cast("array<bigint>"), timestamp_seconds)
    hour_spine = elector_counts.select(
        "constituency_id", explode(hours).alias("hour_start")
    )
    counts = materialize(_sum_per_cell(counts, hour_spine))
    cells = materialize(
        _with_z_scores(counts, elector_counts)
        .join(_party_mix_deviations(votes, candidates), [*_CELL_KEY], "left")
        .join(
            _national_dips(counts.filter(array_contains(hours, col("hour_start")))),
            "hour_start",
            "left",
        )
    )
    quartiles = [
        percentile_approx(f"{name}_z", [0.25, 0.5, 0.75]).alias(name)
        for name in MEASURES
    ]
    baseline = (
        cells.filter(col("expected_ballots") >= 1).agg(struct(*quartiles)).scalar()
    )
    scaled = cells.withColumn("normal", baseline).withColumns(
        {f"{name}_z": _robust_z_score(name) for name in MEASURES}
    )

    score = sqrt(sum(col(f"{name}_z") ** 2 for name in MEASURES))
    magnitudes = [
        struct(F.abs(f"{name}_z").alias("size"), lit(name).alias("name"))
        for name in MEASURES
    ]
    scored = scaled.select(
        *_CELL_KEY,
        "electors",
        "first_votes",
        "ballots",
        "expected_ballots",
        "resends",
        *(f"{name}_z" for name in MEASURES),
        score.alias("score"),
        greatest(*magnitudes)["name"].alias("main_reason"),
    )
    return with_row_number(scored, "review_rank", desc("score"), *_CELL_KEY)


def _count_electors_with_candidates(
    enrolled_voters: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Count electors per constituency, excluding those without candidates, where zero turnout is expected."""
    elector_counts = enrolled_voters.groupBy("constituency_id").agg(
        count("*").alias("electors")
    )
    return elector_counts.join(candidates, "constituency_id", "left_semi")


def _hour_start(time_col: str) -> Column:
    return period_start(col(time_col), HOUR).alias("hour_start")


def _sum_per_cell(*dfs: DataFrame) -> DataFrame:
    """Union the inputs and sum ``_COUNT_COLUMNS`` per cell, treating missing columns as zero."""
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    return unioned.groupBy(*_CELL_KEY).agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNT_COLUMNS)
    )


def _hourly_counts(
    messages: DataFrame, votes: DataFrame, enrolled_voters: DataFrame
) -> DataFrame:
    ballots = (
        decode_ballots(messages, *VOTE_FIELDS, "constituency_id")
        .dropna(subset=["id", "voted_time", "constituency_id"])
        .groupBy(*VOTE_FIELDS, "constituency_id")
        .agg((count("*") - 1).alias("resends"))
        .select(
            "constituency_id",
            _hour_start("voted_time"),
            lit(1).alias("ballots"),
            "resends",
        )
    )
    first_votes = (
        votes.groupBy(col("voter_id").alias("id"))
        .agg(F.min("voting_time").alias("voting_time"))
        .join(enrolled_voters, "id")
        .select(
            "constituency_id", _hour_start("voting_time"), lit(1).alias("first_votes")
        )
    )
    return _sum_per_cell(ballots, first_votes)


def _hours_of_busiest_day(counts: DataFrame, elector_counts: DataFrame) -> range:
    active_cells = counts.filter(col("ballots") > 0).join(
        elector_counts, "constituency_id", "left_semi"
    )
    start_seconds = unix_seconds("hour_start")
    daily_totals = active_cells.groupBy(period_start(start_seconds, DAY)).agg(
        F.sum("ballots").alias("ballots"),
        F.min(start_seconds).alias("first"),
        F.max(start_seconds).alias("last"),
    )
    busiest_day = daily_totals.orderBy(desc("ballots"), "first").first()
    return (
        range(busiest_day["first"], busiest_day["last"] + HOUR, HOUR)
        if busiest_day
        else range(0)
    )


def _national_dips(polling_hour_counts: DataFrame) -> DataFrame:
    """Score how far each hour's national ballot count falls below a baseline set by the peaks before and after it.

    The first and last hours may be partial, so a one-sided comparison is used only when they have no ballots.
    The unpartitioned window holds just one row per polling hour.
    """
    ballots = col("ballots")
    hour_window = Window.orderBy("hour_start")
    max_before = F.max(ballots).over(
        hour_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    max_after = F.max(ballots).over(
        hour_window.rowsBetween(1, Window.unboundedFollowing)
    )
    lower_peak = when(
        (ballots == 0) | ((max_before > 0) & (max_after > 0)),
        least(nullifzero(max_before), nullifzero(max_after)),
    )
    totals = polling_hour_counts.groupBy("hour_start").agg(
        F.sum(ballots).alias("ballots")
    )
    return totals.select(
        "hour_start",
        (-_anscombe_residual("ballots", _BASELINE_DIP_RATIO * lower_peak)).alias(
            "national_dip_z"
        ),
    )


def _party_mix_deviations(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute a G-test of hourly against full-day party shares, as a z-score (Wilson and Hilferty, 1931)."""
    party_votes = (
        votes.groupBy("candidate_id", _hour_start("voting_time"))
        .count()
        .join(get_candidacies(candidates), "candidate_id")
        .groupBy(*_CELL_KEY, "party_id")
        .agg(F.sum("count").alias("votes"))
    )
    constituency_window = Window.partitionBy("constituency_id")

    def sum_votes_by(*columns: str) -> Column:
        return F.sum("votes").over(Window.partitionBy("constituency_id", *columns))

    with_expected = (
        party_votes.withColumn(
            "party_no", dense_rank().over(constituency_window.orderBy("party_id"))
        )
        .withColumn("freedom", F.max("party_no").over(constituency_window) - 1)
        .withColumn(
            "expected",
            sum_votes_by("party_id") / sum_votes_by() * sum_votes_by("hour_start"),
        )
        .filter(col("freedom") > 0)
    )
    g_statistic = 2 * F.sum(col("votes") * ln(col("votes") / col("expected")))
    variance = 2 / (9 * col("freedom"))
    z_score = (cbrt(g_statistic / col("freedom")) - 1 + variance) / sqrt(variance)
    return (
        with_expected.groupBy(*_CELL_KEY, "freedom")
        .agg(z_score.alias("party_mix_z"))
        .drop("freedom")
    )


def _with_z_scores(counts: DataFrame, elector_counts: DataFrame) -> DataFrame:
    hourly_totals = counts.groupBy("hour_start").agg(
        F.sum("ballots").alias("hour_ballots"),
        F.sum("first_votes").alias("hour_first_votes"),
    )
    aggregate_columns = {
        "day_ballots": F.sum("ballots").over(Window.partitionBy("constituency_id")),
        "all_electors": elector_counts.agg(F.sum("electors")).scalar(),
        "all_ballots": counts.agg(F.sum("ballots")).scalar(),
        # Use the ballot-weighted median of per-cell resend rates so a stuck terminal cannot skew the baseline.
        "resend_rate": counts.agg(
            percentile(try_divide("resends", "ballots"), 0.5, col("ballots"))
        ).scalar(),
    }
    cells = (
        counts.join(hourly_totals, "hour_start")
        .join(elector_counts, "constituency_id", "left")
        .fillna({"electors": 0})
    )
    expected_ballots = col("day_ballots") * try_divide("hour_ballots", "all_ballots")
    expected_first_votes = col("electors") * try_divide(
        "hour_first_votes", "all_electors"
    )
    return cells.withColumns(aggregate_columns).withColumns(
        {
            "expected_ballots": coalesce(expected_ballots, lit(0.0)),
            "turnout_z": _anscombe_residual("first_votes", expected_first_votes),
            "pace_z": _anscombe_residual("ballots", expected_ballots),
            "resends_z": _anscombe_residual(
                "resends", col("ballots") * col("resend_rate")
            ),
        }
    )


def _anscombe_residual(observed_col: str, expected: Column) -> Column:
    """Return a count's deviation from its expected value, in Poisson standard deviations (Anscombe, 1948)."""
    return 2 * (sqrt(col(observed_col) + 3 / 8) - sqrt(expected + 3 / 8))


def _robust_z_score(measure: str) -> Column:
    """Centre a measure on its median and scale it by its normalized IQR, floored at 1 (the sampling noise)."""
    if measure == "national_dip":
        return greatest("national_dip_z", lit(0.0))
    q1, median, q3 = (col("normal")[measure][index] for index in range(3))
    scale = greatest((q3 - q1) / _NORMAL_IQR, lit(1.0))
    z_score = coalesce(
        (col(f"{measure}_z") - coalesce(median, lit(0.0))) / scale, lit(0.0)
    )
    return greatest(z_score, lit(0.0)) if measure in _ONE_SIDED_MEASURES else z_score


def unusual_polling_scores(
    spark: SparkSession,
    data_dir: str,
    opens: str | None = None,
    closes: str | None = None,
) -> DataFrame:
    """Rank (constituency, hour) cells by anomalies in turnout, pace, resends and party shares.

    ``opens`` and ``closes`` are ISO timestamps bounding the polling hours. UTC is assumed if no offset is given.
    """
    if (opens is None) != (closes is None):
        raise ValueError("give both the opening and the closing time, or neither")
    polling_hours = (
        None
        if opens is None
        else range(_epoch_second(opens) // HOUR * HOUR, _epoch_second(closes), HOUR)
    )
    tables = open_data(spark, data_dir).tables(
        "ballot_messages", "votes", "voters", "candidates"
    )
    return score_polling_hours(*tables, polling_hours)


def _epoch_second(iso_timestamp: str) -> int:
    parsed = datetime.fromisoformat(iso_timestamp)
    return int(parsed.replace(tzinfo=parsed.tzinfo or UTC).timestamp())
