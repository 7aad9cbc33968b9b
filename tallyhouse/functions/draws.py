"""Deterministic pseudo-random values, generated by hashing a seed with a row's key columns.

Unlike ``rand()``, these do not depend on row order or partitioning, so task retries and job reruns
produce the same values. ``salt`` keeps different draws for the same row independent.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    md5,
    nullif,
    pmod,
    regexp_replace,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

DEFAULT_SEED = 42

_FRACTION_BITS = 53


def seeded_hash(seed: int, salt: str, *key_columns: str) -> Column:
    """Return a uniformly distributed 64-bit hash. Sorting by it puts rows in pseudo-random order."""
    return xxhash64(lit(f"{salt}:{seed}"), *key_columns)


def pick(num_choices: Column | int, seed: int, salt: str, *key_columns: str) -> Column:
    """Return a uniform random integer from 1 to ``num_choices`` inclusive, or null if ``num_choices`` is 0."""
    return (
        pmod(seeded_hash(seed, salt, *key_columns), nullif(lit(num_choices), lit(0)))
        + 1
    )


def bernoulli_trial(
    probability: float, seed: int, salt: str, *key_columns: str
) -> Column:
    """Return a boolean column that is true with the given probability."""
    fraction = (
        shiftrightunsigned(seeded_hash(seed, salt, *key_columns), 64 - _FRACTION_BITS)
        / 2.0**_FRACTION_BITS
    )
    return fraction < probability


def deterministic_uuid(*key_columns: str) -> Column:
    """Return a UUID-formatted hash of the key columns that is stable across reruns."""
    digest = md5(to_json(struct(*key_columns)))
    return regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
