"""Predict each voter's turnout probability using logistic regression on age, gender and constituency.

Voters with the same feature values form a group, keyed by the ``kind`` column. The model is fitted on group counts,
so the training set does not grow with the electoral roll. Predictions are made per group and joined back to voters.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, to_json, try_divide

from tallyhouse.functions.draws import DEFAULT_SEED, bernoulli_trial
from tallyhouse.functions.numbers import age_decade
from tallyhouse.operators.skew import look_up
from tallyhouse.plans.results.turnout import with_voted
from tallyhouse.session import materialize, new_work_folder
from tallyhouse.sources import open_data
from tallyhouse.sources.stored_table import save_table

HOLDOUT_FRACTION = 0.2

# Main effects and interactions. Each combination of values in the listed fields gets its own coefficient.
_EFFECTS = {
    "by_decade": ["age_decade"],
    "by_gender": ["gender"],
    "by_gender_and_decade": ["gender", "age_decade"],
    "by_constituency": ["constituency_id"],
}

# Upper bound only: training stops at convergence, well before this limit.
_MAX_ITERATIONS = 10_000

# L2 regularization, expressed as the standard deviation of a zero-mean normal prior in log-odds. It shrinks small
# constituencies towards the average and weakens as the number of voters grows.
_PRIOR_STDDEV = 0.3

# Fallback probability used when the training set is empty.
_DEFAULT_PROBABILITY = 0.5


def score_turnout(
    voters: DataFrame, votes: DataFrame, output: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each voter's ``voted`` label, ``held_out`` flag and predicted ``probability`` of voting.

    Writes the per-group probabilities to ``<output>/chances``, and the model and baseline holdout errors to
    ``<output>/errors``.
    """
    is_held_out = bernoulli_trial(HOLDOUT_FRACTION, seed, "held out", "id").alias(
        "held_out"
    )
    # Wrap the features in a struct to get a null-safe join key.
    group_key = struct(age_decade(), "gender", "constituency_id").alias("kind")
    labelled = materialize(
        with_voted(voters.select("id", is_held_out, group_key), votes)
    )
    group_counts = materialize(
        labelled.groupBy("voted", "held_out", "kind").agg(count("*").alias("voters"))
    )
    model = fit_turnout(group_counts.filter(~col("held_out")))
    predictions = save_table(
        _with_probability(group_counts.select("kind").distinct(), model),
        f"{output}/chances",
    )
    save_table(
        _evaluate_holdout(
            group_counts.join(predictions, "kind").select("*", "kind.age_decade")
        ),
        f"{output}/errors",
    )
    scored = look_up(labelled, predictions, ["kind"], rereadable=True)
    return scored.select(
        col("id").alias("voter_id"), "voted", "held_out", "probability"
    )


def fit_turnout(group_counts: DataFrame) -> PipelineModel | None:
    """Fit a model predicting ``voted`` from ``kind``, weighted by ``voters``. Unseen categories have no effect."""
    voter_count = group_counts.agg(F.sum("voters")).first()[0]
    if voter_count is None:
        return None
    index_cols, vector_cols = (
        [f"{name}_{suffix}" for name in _EFFECTS] for suffix in ("number", "vector")
    )
    stages = [
        StringIndexer(
            inputCols=list(_EFFECTS),
            outputCols=index_cols,
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=vector_cols),
        VectorAssembler(inputCols=vector_cols, outputCol="features"),
        LogisticRegression(
            weightCol="voters",
            family="binomial",
            regParam=1 / (voter_count * _PRIOR_STDDEV**2),
            standardization=False,
            maxIter=_MAX_ITERATIONS,
        ),
    ]
    return Pipeline(stages=stages).fit(
        _with_categories(group_counts).withColumn("label", col("voted").cast("double"))
    )


def _with_categories(df: DataFrame) -> DataFrame:
    """Add a categorical column per effect. JSON encoding makes null a category and keeps combinations distinct."""
    group_key = col("kind")
    return df.withColumns(
        {
            name: to_json(struct(*map(group_key.getField, fields)))
            for name, fields in _EFFECTS.items()
        }
    )


def _with_probability(df: DataFrame, model: PipelineModel | None) -> DataFrame:
    if model is None:
        return df.withColumn("probability", lit(_DEFAULT_PROBABILITY))
    scored = model.transform(_with_categories(df))
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    )


def _evaluate_holdout(group_counts: DataFrame) -> DataFrame:
    """Compute the holdout mean squared error of the model and of a baseline using training turnout by age decade."""
    label = col("voted").cast("int")

    def weighted_mean(value: Column) -> Column:
        return try_divide(F.sum(value * col("voters")), F.sum("voters"))

    training = group_counts.filter(~col("held_out"))
    turnout_by_decade = training.groupBy("age_decade").agg(
        weighted_mean(label).alias("decade_turnout")
    )
    holdout = (
        group_counts.filter("held_out")
        .join(turnout_by_decade, "age_decade", "left")
        .withColumn(
            "baseline",
            coalesce("decade_turnout", training.agg(weighted_mean(label)).scalar()),
        )
    )
    return holdout.agg(
        coalesce(F.sum("voters"), lit(0)).alias("held_out_voters"),
        weighted_mean((col("probability") - label) ** 2).alias("model_error"),
        weighted_mean((col("baseline") - label) ** 2).alias("baseline_error"),
    )


def turnout_model(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Predict the turnout probability of every voter on the roll and write an evaluation report."""
    voters, votes = open_data(spark, data_dir).tables("voters", "votes")
    return score_turnout(
        voters, votes, output or new_work_folder(spark, "turnout_model"), seed
    )
