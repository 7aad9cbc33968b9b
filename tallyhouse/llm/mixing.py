"""Mix sources to target weights using weighted sampling without replacement.

Each source gets a share of the budget. It is repeated for as many full epochs as that share allows, and the remainder
is filled with the documents that have the smallest sampling keys. A key is an exponential variate divided by the
document's quality weight, so ordering by key gives a weighted sample (Efraimidis and Spirakis, "Weighted random
sampling with a reservoir", 2006).

Only each document's source, key and size are shuffled. They yield one cutoff key per source, which is then applied to
the documents in their existing partitions.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_count,
    sequence,
    struct,
    substr,
    try_divide,
    when,
)

from tallyhouse.llm.tables import (
    left_join_lookup,
    uniform_hash,
    unique_column_name,
    sanitise_text,
    word_count,
)
from tallyhouse.operators.ordering import with_row_number
from tallyhouse.session import materialize, shuffle_partitions

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
SourceWeights = Callable[[DataFrame], DataFrame]

# If a source misses its target by more than this fraction, its cutoff is recomputed up to MAX_CUTOFF_RETRIES times.
DEFAULT_TOLERANCE = 0.01
MAX_CUTOFF_RETRIES = 3

_MIN_QUALITY = 1e-9


def named_weights(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> SourceWeights:
    """Assign weights by source name. Unlisted sources and the null source get ``default_weight``."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight_exprs = [
            when(col("source") == name, float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn(
            "weight", coalesce(*weight_exprs, lit(float(default_weight)))
        )

    return assign_weights


def cyclic_weights(weights: Sequence[float]) -> SourceWeights:
    """Assign ``weights`` round-robin to the sources in code point order, with the null source last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = with_row_number(sources, "place", asc_nulls_last("source"))
        weight_index = ((col("place") - 1) % len(weights)).cast("int")
        return numbered.withColumn(
            "weight", lit([float(weight) for weight in weights])[weight_index]
        ).drop("place")

    return assign_weights


def prose_weight(text_col: str | Column) -> Column:
    """Return a heuristic quality weight: 1 for plain prose, approaching 0 as the ratio of symbols and markup rises."""
    text = sanitise_text(text_col)
    symbol_ratio = regexp_count(text, lit(r"[!#$%&*<=>\\^_{|}~]")) / greatest(
        length(text), lit(1)
    )
    return F.pow(1 - symbol_ratio, 8)


def mix_sources(
    docs: DataFrame,
    weights: SourceWeights,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    *,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 0,
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Compute how many times each row of ``docs`` appears in the mix. Requires ``doc_id`` and ``source`` columns.

    A total of ``budget`` times the corpus size is allocated to the sources by their ``weights``. Each target is capped
    at ``max_epochs`` times the source size; the excess is redistributed by weight, or unused if all sources are capped.
    ``size`` defaults to the word count of ``text`` and ``quality`` to its ``prose_weight``.

    Adds ``size``, ``source_size``, the source's ``target``, ``copies`` and ``taken`` (size times copies).
    Documents are never split. If the document at the cutoff is so long that its source would miss the target by more
    than the relative ``tolerance``, it is included or excluded first, and the cutoff is recomputed over the remaining
    documents to compensate. No source misses its target by more than half the size of its longest document.

    The null source is treated like any other, and a null or negative size counts as 0. Rows with null, NaN or
    non-positive quality are sampled last. Rows with equal id and quality share a key and are kept or dropped together.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError(
            "the budget must not be negative, and max_epochs must be positive"
        )
    size = greatest(word_count("text") if size is None else size.cast("long"), lit(0))
    quality = prose_weight("text") if quality is None else quality.cast("double")
    group_col, weight_col, plan_col = (
        unique_column_name(docs, name) for name in ("group", "quality_weight", "plan")
    )

    # Unlike the source, the group is never null, so it is safe to use as a join key.
    keyed_docs = docs.withColumns(
        {
            group_col: coalesce(
                concat(lit("="), col("source").cast("string")), lit("")
            ),
            weight_col: least(
                greatest(nanvl(quality, lit(0.0)), lit(_MIN_QUALITY)),
                lit(1 / _MIN_QUALITY),
            ),
        }
    )
    log_key = log(-log(uniform_hash(lit(seed), "doc_id", weight_col)) / col(weight_col))
    doc_keys = materialize(
        keyed_docs.select(group_col, log_key, size).toDF("group", "key", "size")
    )

    source_sizes = doc_keys.groupBy("group").agg(F.sum("size").alias("source_size"))
    sources = source_sizes.withColumn(
        "source", when(col("group") != "", substr("group", lit(2)))
    )
    targets = _with_targets(materialize(weights(sources)), budget, max_epochs)
    plans = _with_cutoffs(targets, doc_keys, tolerance).select(
        col("group").alias(group_col),
        struct(
            "source_size",
            "target",
            "epochs",
            "cut",
            "cut_is_taken",
            "keys_in",
            "keys_out",
        ).alias(plan_col),
    )

    plan = col(plan_col)
    within_cutoff = (log_key < plan["cut"]) | (
        plan["cut_is_taken"] & (log_key == plan["cut"])
    )
    is_sampled = array_contains(plan["keys_in"], log_key) | (
        within_cutoff & ~array_contains(plan["keys_out"], log_key)
    )
    copies = plan["epochs"] + when(is_sampled, 1).otherwise(0)
    mixed_docs = left_join_lookup(keyed_docs, plans, [group_col]).withColumns(
        {
            "size": size,
            "source_size": plan["source_size"],
            "target": plan["target"],
            "copies": copies,
        }
    )
    return mixed_docs.withColumn("taken", col("size") * col("copies")).drop(
        group_col, weight_col, plan_col
    )


def explode_epochs(mixed_docs: DataFrame) -> DataFrame:
    """Explode the output of ``mix_sources`` into one row per copy, with a zero-based ``epoch``."""
    selected_docs = mixed_docs.filter(col("copies") > 0)
    return selected_docs.withColumn(
        "epoch", explode(sequence(lit(0), col("copies") - 1))
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` size, its number of full ``epochs``, and the remainder to sample (``rest``).

    Uses water-filling: the size per unit of weight is raised until the excess from capped sources is redistributed.
    """
    weight = greatest("weight", lit(0.0))
    max_size = col("source_size") * float(max_epochs)
    size_per_weight = 0.0
    while True:
        is_capped = weight * size_per_weight >= max_size
        remaining_budget = F.sum("source_size") * float(budget) - F.sum(
            when(is_capped, max_size).otherwise(0.0)
        )
        next_size_per_weight = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_size_per_weight is None or next_size_per_weight <= size_per_weight:
            break
        size_per_weight = next_size_per_weight
    target = least(weight * size_per_weight, max_size)
    epochs = floor(target / greatest("source_size", lit(1))).cast("int")
    return sources.withColumns(
        {
            "target": target,
            "epochs": epochs,
            "rest": target - epochs * col("source_size"),
        }
    )


def _with_cutoffs(
    targets: DataFrame, doc_keys: DataFrame, tolerance: float
) -> DataFrame:
    """Add each source's cutoff and the long boundary documents to include (``keys_in``) or exclude (``keys_out``)."""
    empty_keys = array().cast("array<double>")
    sampling_state = targets.withColumns(
        {"pool": col("source_size"), "keys_in": empty_keys, "keys_out": empty_keys}
    )
    exceeds_tolerance = coalesce(col("miss") > tolerance * col("target"), lit(False))
    for attempt in range(MAX_CUTOFF_RETRIES + 1):
        plans = materialize(
            sampling_state.join(
                _compute_cutoffs(doc_keys, sampling_state), "group", "left"
            )
        )
        retry_plans = plans.filter(exceeds_tolerance)
        if attempt == MAX_CUTOFF_RETRIES or retry_plans.isEmpty():
            break
        flagged_keys = left_join_lookup(
            doc_keys,
            retry_plans.select("group", col("cut").alias("key"), "miss"),
            ["group", "key"],
        )
        doc_keys = flagged_keys.filter(col("miss").isNull()).drop("miss")
        sampling_state = (
            plans.filter(~exceeds_tolerance)
            .unionByName(_resolve_boundary_documents(retry_plans))
            .select(*sampling_state.columns)
        )
    return plans


def _resolve_boundary_documents(plans: DataFrame) -> DataFrame:
    """Remove the boundary document from ``pool``, and include or exclude it so the others can best fill ``rest``."""
    remainder = col("rest")
    boundary_size = col("cut_size")
    remaining_pool = col("pool") - boundary_size
    excess = greatest(boundary_size - remainder, lit(0))
    shortfall = greatest(remainder - remaining_pool, lit(0))
    is_included = when(excess == shortfall, col("cut_is_taken")).otherwise(
        excess < shortfall
    )

    def append_cutoff_if(keys_col: str, condition: Column) -> Column:
        return when(condition, array_append(keys_col, col("cut"))).otherwise(
            col(keys_col)
        )

    return plans.withColumns(
        {
            "pool": remaining_pool,
            "rest": least(
                when(is_included, remainder - boundary_size).otherwise(remainder),
                remaining_pool,
            ),
            "keys_in": append_cutoff_if("keys_in", is_included),
            "keys_out": append_cutoff_if("keys_out", ~is_included),
        }
    )


def _compute_cutoffs(doc_keys: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each source's cutoff key, whether including it is closer to the target, and the absolute error (``miss``).

    The cutoff is the key at which the cumulative size reaches ``rest``. It is found in two passes so that no task sorts
    an entire source: first across key ranges (slices), then within the slice that contains it. The logarithm of an
    exponential variate has a density below 1/e, so regardless of the weights, a slice holds less of its source than an
    average shuffle partition does.
    """
    sliced_keys = doc_keys.withColumn(
        "slice", floor(col("key") * shuffle_partitions(doc_keys.sparkSession))
    )
    slice_sizes = sliced_keys.groupBy("group", "slice").agg(F.sum("size").alias("size"))
    cutoff_slices = _find_cutoff_parts(
        slice_sizes.join(targets.select("group", "rest"), "group"), "slice"
    ).drop("size")
    candidates = left_join_lookup(
        sliced_keys, cutoff_slices, ["group", "slice"]
    ).filter(col("rest").isNotNull())
    cutoff_keys = _find_cutoff_parts(
        candidates.groupBy("group", "rest", "key").agg(F.sum("size").alias("size")),
        "key",
    )
    shortfall = col("rest")
    excess = col("size") - col("rest")
    cutoffs = cutoff_keys.select(
        "group", "key", "size", shortfall >= excess, least(shortfall, excess)
    )
    return cutoffs.toDF("group", "cut", "cut_size", "cut_is_taken", "miss")


def _find_cutoff_parts(parts: DataFrame, order_col: str) -> DataFrame:
    """Return the row per group where cumulative ``size`` reaches ``rest``, subtracting earlier rows from ``rest``."""
    preceding_size = F.sum("size").over(
        Window.partitionBy("group").orderBy(order_col)
    ) - col("size")
    remainder = col("rest")
    return parts.withColumn("rest", remainder - preceding_size).filter(
        (remainder > 0) & (remainder <= col("size"))
    )
