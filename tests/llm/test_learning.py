import numpy as np
import pytest

from tallyhouse.llm.boosting import BoostingParams, fit_calibrated_trees, fit_trees
from tallyhouse.llm.calibration import fit_isotonic, sigmoid
from tallyhouse.llm.tables import bounded_sample, labelled_sample
from tests.support import to_multiset


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((4000, 3))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)).astype(int)
    trees = fit_trees(features[:3000], labels[:3000])
    assert ((trees.margins(features[3000:]) > 0) == labels[3000:]).mean() > 0.97


def test_calibrated_probabilities_match_held_out_frequencies():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20_000, 2))
    labels = (rng.random(20_000) < sigmoid(2 * features[:, 0] - 1)).astype(int)
    # With only three trees, the uncalibrated model is severely underconfident.
    model, _ = fit_calibrated_trees(
        features[:8000], labels[:8000], np.arange(8000) % 4, BoostingParams(trees=3)
    )
    probabilities = model.probabilities(features[8000:])
    for bin_indices in np.array_split(np.argsort(probabilities), 4):
        assert probabilities[bin_indices].mean() == pytest.approx(
            labels[8000:][bin_indices].mean(), abs=0.03
        )


def test_isotonic_regression_pools_adjacent_violators():
    calibration = fit_isotonic(
        np.array([1.0, 2, 3, 4, 4, 6]), np.array([0, 1, 0, 0, 0, 1])
    )
    assert calibration(np.array([-9, 1, 3.25, 6, 9])).tolist() == [0, 0, 0.25, 1, 1]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(5000)
    sample = to_multiset(bounded_sample(df, 50, "id"))
    assert len(sample) == 50 and sample == to_multiset(
        bounded_sample(df.repartition(3), 50, "id")
    )


def test_labelled_sample_has_one_valid_label_and_one_text_per_document(spark):
    docs = spark.createDataFrame(
        [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")],
        "doc_id long, text string",
    )
    labels = spark.createDataFrame(
        [(1, 0), (1, 1), (2, 0), (3, None), (4, 7), (None, 1), (9, 1)],
        "doc_id long, mark int",
    )
    assert to_multiset(
        labelled_sample(docs, labels, "mark", 10), "doc_id", "text", "label"
    ) == {(1, "a", 1): 1, (2, "", 0): 1}
