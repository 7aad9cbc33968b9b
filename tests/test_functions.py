import uuid
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.functions import col, unix_seconds

from tallyhouse.functions.draws import deterministic_uuid, bernoulli_trial, pick
from tallyhouse.functions.numbers import age_decade, descending_sort_key, percentage
from tallyhouse.functions.text import full_name, normalise_name
from tallyhouse.functions.times import HOUR, hour_label, period_start
from tallyhouse.session import overridden
from tests.support import OPENING_SECOND, to_multiset


def evaluate(spark, schema, rows, expression) -> list:
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def test_percentage_rounds_half_up(spark):
    pairs = [
        (part, total)
        for total in (3, 2000, 2**62)
        for part in (*range(-3, 60), total // 7, total)
    ]
    expected = [
        float((Decimal(100 * part) / total).quantize(Decimal("0.1"), ROUND_HALF_UP))
        for part, total in pairs
    ]
    percentage_col = percentage(col("part"), col("whole"))
    assert evaluate(
        spark, "part bigint, whole bigint", [*pairs, (0, 0)], percentage_col
    ) == [*expected, None]


def test_age_decade_floors_negative_ages(spark):
    assert evaluate(spark, "age int", [(-1,), (0,), (19,), (20,)], age_decade()) == [
        -10,
        0,
        10,
        20,
    ]


def test_descending_sort_key_handles_bigint_bounds(spark):
    keys = evaluate(
        spark, "n bigint", [(2**63 - 1,), (0,), (-(2**63),)], descending_sort_key("n")
    )
    assert keys == sorted(keys)


def test_hour_buckets_and_labels_use_utc(spark):
    epoch_seconds = [(OPENING_SECOND + HOUR - 1,), (-1,)]
    hour_start_col = unix_seconds(period_start(col("second"), HOUR))
    assert evaluate(spark, "second int", epoch_seconds, hour_start_col) == [
        OPENING_SECOND,
        -HOUR,
    ]
    assert evaluate(spark, "second int", epoch_seconds, hour_label(col("second"))) == [
        "2026-04-14T07",
        "1969-12-31T23",
    ]


def test_hour_label_ignores_dst_gap_in_session_time_zone(spark):
    dst_gap_timestamp = int(datetime(2026, 3, 8, 2, 30, tzinfo=UTC).timestamp())
    with overridden(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert evaluate(
            spark, "second int", [(dst_gap_timestamp,)], hour_label(col("second"))
        ) == ["2026-03-08T02"]


def test_full_name_skips_nulls_and_keeps_empty_strings(spark):
    name_parts = [("Mx", "Ray"), (None, "Ray"), ("", "Ray"), (None, None)]
    name_col = full_name(col("title"), col("last"))
    assert evaluate(spark, "title string, last string", name_parts, name_col) == [
        "Mx Ray",
        "Ray",
        " Ray",
        None,
    ]


def test_normalise_name_changes_only_case_and_spaces(spark):
    assert evaluate(
        spark, "name string", [("  ÄNN   Lee\t ",)], normalise_name("name")
    ) == ["änn lee\t"]


def test_random_draws_are_uniform_and_independent_across_salts(spark):
    draws = to_multiset(
        spark.range(60_000).select(
            pick(3, 1, "one", "id").alias("side"),
            bernoulli_trial(0.25, 1, "other", "id"),
        )
    )
    for choice in (1, 2, 3):
        assert abs(draws[choice, True] - 5000) < 300
        assert abs(draws[choice, False] - 15_000) < 450


def test_pick_returns_null_for_zero_choices(spark):
    assert spark.range(1).select(pick(0, 1, "any", "id")).first()[0] is None


def test_deterministic_uuid_is_stable_and_avoids_concatenation_collisions(spark):
    first, second, repeated = evaluate(
        spark, "a int, b int", [(1, 11), (11, 1), (1, 11)], deterministic_uuid("a", "b")
    )
    assert str(uuid.UUID(first)) == first == repeated != second
