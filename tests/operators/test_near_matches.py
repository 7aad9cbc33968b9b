import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, md5, when

from tallyhouse.operators import near_matches
from tallyhouse.operators.near_matches import find_pairs_within_one_edit
from tests.support import to_multiset


def is_within_one_edit(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) <= 1
    return any(
        longer[:index] + longer[index + 1 :] == shorter for index in range(len(longer))
    )


@pytest.mark.parametrize(("few", "bundle_size"), [(10_000, 500), (32, 500), (1, 2)])
def test_every_block_size_tier_matches_brute_force(
    spark, monkeypatch, few, bundle_size
):
    monkeypatch.setattr(near_matches, "FEW", few)
    monkeypatch.setattr(near_matches, "BUNDLE_SIZE", bundle_size)
    rng = random.Random(5)
    texts = ["".join(rng.choices("ab😀", k=rng.randrange(7))) for _ in range(400)]
    rows = [
        (rng.choice(["hot"] * 12 + ["small", "other", None]), text) for text in texts
    ]
    rows += [
        ("hot", text)
        for text in (
            None,
            "x" * 300,
            "x" * 299 + "y",
            "y" + "x" * 300,
            "x" * 298 + "zz",
        )
    ]
    rows = [(f"id{i:03d}", block, text) for i, (block, text) in enumerate(rows)]
    expected = Counter(
        (left[0], right[0], int(left[2] != right[2]))
        for left, right in combinations([row for row in rows if None not in row], 2)
        if left[1] == right[1] and is_within_one_edit(left[2], right[2])
    )
    df = spark.createDataFrame(rows, "id string, area string, name string")
    assert (
        to_multiset(find_pairs_within_one_edit(df, "id", col("name"), ["area"]))
        == expected
    )


def test_large_block_returns_only_injected_matches(spark):
    num_names = 40_000
    name = concat(
        lit("the same first half "),
        F.left(md5((col("id") % num_names).cast("string")), lit(12)),
    )
    name_with_typos = when(col("id") < num_names, name).otherwise(
        concat(name, lit("x"))
    )
    df = spark.range(num_names + 5).select(
        "id", name_with_typos.alias("name"), lit(1).alias("area")
    )
    expected = Counter((i, num_names + i, 1) for i in range(5))
    assert (
        to_multiset(find_pairs_within_one_edit(df, "id", col("name"), ["area"]))
        == expected
    )
