"""An exact similarity self-join on strings within edit distance 1.

Comparing all pairs in a large block takes quadratic time. Here the cost scales with the number of rows and matching
pairs, because each row is compared with only a few candidates:

1. Most rows are in singleton or small blocks, where they are compared pairwise.
2. In a large block, rows with identical text are grouped into buckets of bounded size, and only buckets are
   compared. Strings within one edit share their first or second half, so the halves serve as blocking keys,
   and buckets that share an infrequent half are compared pairwise.
3. For a frequent half, the remainders of two matching strings become equal after deleting at most one character from
   each, so the buckets are joined on those deletion variants.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_size,
    bit_count,
    bool_or,
    call_function,
    ceil,
    char_length,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    inline,
    least,
    left,
    levenshtein,
    lit,
    pmod,
    right,
    sequence,
    shiftright,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from tallyhouse.operators.skew import split_hot_keys
from tallyhouse.session import materialize, shuffle_partitions

BUNDLE_SIZE = 500

# Maximum members per block or half key for pairwise comparison. Up to this size, comparing is cheaper than a shuffle.
FEW = 32


def find_pairs_within_one_edit(
    rows: DataFrame, id_col: str, text: Column, block: Sequence[str]
) -> DataFrame:
    """Return all pairs of rows with equal, non-null ``block`` columns and ``text`` within edit distance 1.

    The result has ``low`` and ``high``, the smaller and larger ``id_col`` of the pair, and ``edits``.
    ``text`` is evaluated only for blocks with more than one row.
    """
    counted = (
        split_hot_keys(rows.dropna(subset=block), block)
        .with_group_facts(_members=count("*"))
        .reunite()
    )
    entries = materialize(
        counted.filter(col("_members") > 1).select(
            col(id_col).alias("id"),
            struct(*block).alias("block"),
            text.alias("text"),
            (col("_members") > FEW).alias("is_crowded"),
        )
    ).dropna(subset="text")
    pairs = _match_small_blocks(entries.filter(~col("is_crowded")).drop("is_crowded"))
    large_block_entries = entries.filter("is_crowded").drop("is_crowded")
    return (
        pairs
        if large_block_entries.isEmpty()
        else pairs.union(_match_large_blocks(large_block_entries))
    )


def _match_small_blocks(entries: DataFrame) -> DataFrame:
    matches = _match_on_shared_keys(
        entries.select(struct(*entries.columns).alias("one"), xxhash64("block"))
    )
    return matches.select(
        col("one.id").alias("low"), col("other.id").alias("high"), _edit_distance()
    )


def _match_large_blocks(entries: DataFrame) -> DataFrame:
    buckets = materialize(_group_entries_by_text(entries))
    bucket = struct(*buckets.columns)
    self_pairs = buckets.filter(array_size("ids") > 1).select(
        bucket.alias("one"), bucket.alias("other")
    )
    return (
        _match_on_shared_keys(_with_blocking_keys(buckets))
        .union(self_pairs)
        # Use a fixed partition count because AQE cannot predict that one row will explode into many pairs.
        .repartition(shuffle_partitions(entries.sparkSession), "one", "other")
        .distinct()
        .select(
            _edit_distance(),
            (col("one") != col("other")).alias("two_bundles"),
            col("one.ids").alias("id"),
            col("other.ids").alias("other_id"),
        )
        .withColumn("id", explode("id"))
        .withColumn("other_id", explode("other_id"))
        .filter(col("two_bundles") | (col("id") < col("other_id")))
        .select(
            least("id", "other_id").alias("low"),
            greatest("id", "other_id").alias("high"),
            "edits",
        )
    )


def _match_on_shared_keys(keyed_members: DataFrame) -> DataFrame:
    """Self-join (member, key) rows and return the matching ``one``, ``other`` pairs, once per shared key."""
    is_match = (
        (bit_count(col("letters").bitwiseXOR(col("other_letters"))) <= 2)
        & (col("one.block") == col("other.block"))
        & (col("one") < col("other"))
        & (levenshtein("one.text", "other.text", 1) >= 0)
    )
    members = keyed_members.toDF("one", "key").withColumn(
        "letters", _char_parity_mask("one.text")
    )
    # Spark's size estimates ignore the fan-out of an explode, so hint a sort-merge join to prevent a broadcast.
    candidate_pairs = members.join(
        members.toDF("other", "key", "other_letters").hint("merge"), "key"
    )
    return candidate_pairs.filter(is_match).select("one", "other")


def _char_parity_mask(text: str) -> Column:
    """Build a 64-bit mask in which each character flips one bit.

    An edit changes at most two bits, so comparing masks rules out most pairs cheaply.
    """

    def flip_bit(mask: Column, character: Column) -> Column:
        return mask.bitwiseXOR(
            call_function("shiftleft", lit(1).cast("bigint"), F.ascii(character) % 64)
        )

    return aggregate(split(text, ""), lit(0).cast("bigint"), flip_bit)


def _edit_distance() -> Column:
    return (col("one.text") != col("other.text")).cast("int").alias("edits")


def _group_entries_by_text(entries: DataFrame) -> DataFrame:
    """Collect ``ids`` per ``text`` and ``block``, hashing large groups into buckets of about ``BUNDLE_SIZE``."""

    def collect_buckets(counted: DataFrame) -> DataFrame:
        bucket_id = pmod(xxhash64("id"), ceil(col("entries") / BUNDLE_SIZE)).alias(
            "bundle"
        )
        return (
            counted.groupBy("text", "block", bucket_id)
            .agg(collect_list("id").alias("ids"))
            .drop("bundle")
        )

    split_entries = split_hot_keys(entries, ["text", "block"])
    return (
        split_entries.with_group_facts(entries=count("*"))
        .transform(collect_buckets)
        .reunite()
    )


def _with_blocking_keys(buckets: DataFrame) -> DataFrame:
    """Return one row per bucket and shared blocking key: a half key, or a deletion key if the half is frequent."""
    halves = split_hot_keys(buckets.select("*", inline(_half_keys())), ["half"])
    half_stats = halves.with_group_facts(
        members=count("*"), useful=bool_or("is_shorter")
    ).reunite()
    keys = when(col("members") <= FEW, array("half")).otherwise(_deletion_keys())
    return materialize(
        half_stats.filter((col("members") > 1) & col("useful"))
        .select(struct(*buckets.columns).alias("bundle"), explode(keys).alias("key"))
        .withColumn("sharers", count("*").over(Window.partitionBy("key")))
        .filter(col("sharers") > 1)
        .drop("sharers")
    )


def _half_keys() -> Column:
    """Build a string's four blocking keys: one per half, as either the shorter or the longer string of a pair."""
    text = col("text")
    text_length = char_length("text")
    keys = []
    for length_diff in (0, 1):
        shorter_length = text_length - length_diff
        midpoint = shiftright(shorter_length, 1)
        splits = {
            "first": (left(text, midpoint), right(text, text_length - midpoint)),
            "second": (
                right(text, shorter_length - midpoint),
                left(text, midpoint + length_diff),
            ),
        }
        for side, (shared, rest) in splits.items():
            half_key = xxhash64("block", shorter_length, lit(side), shared)
            keys.append(
                struct(
                    half_key.alias("half"),
                    rest.alias("rest"),
                    lit(length_diff == 0).alias("is_shorter"),
                )
            )
    return array(*keys)


def _deletion_keys() -> Column:
    """Hash each single-character deletion of ``rest``. The last index is past the end and leaves it unchanged."""

    def hash_deletion(index: Column) -> Column:
        return xxhash64("half", concat(left("rest", index), substr("rest", index + 2)))

    return array_distinct(
        transform(sequence(lit(0), char_length("rest")), hash_deletion)
    )
