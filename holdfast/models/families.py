"""Registry of classifier families and their default hyperparameters."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from holdfast.models.boosting import Boosting
from holdfast.models.knn import NearestNeighbours
from holdfast.models.linear import Logistic
from holdfast.models.mllib import NeuralNetwork, RandomForest
from holdfast.models.svm import KernelSvm
from holdfast.models.training import Learner

_SAMPLED_SECOND_ORDER_PARAMS = {
    "max_depth": 5,
    "subsample": 0.8,
    "feature_share": 0.8,
    "second_order": True,
}

BASELINE_FAMILIES: dict[str, Learner] = {
    "logistic_regression": Logistic(),
    "random_forest": RandomForest(),
    "gradient_boosting": Boosting(max_depth=3),
    "newton_boosting": Boosting(
        l2=1.0, min_leaf_hessian=1.0, **_SAMPLED_SECOND_ORDER_PARAMS
    ),
    "leafwise_boosting": Boosting(
        max_leaves=31, min_leaf_rows=20, **_SAMPLED_SECOND_ORDER_PARAMS
    ),
}

ENSEMBLE_FAMILIES: dict[str, Learner] = {
    **BASELINE_FAMILIES,
    "random_forest": RandomForest(min_leaf_rows=4),
    "gradient_boosting": Boosting(max_depth=5),
    "svm": KernelSvm(),
    "mlp": NeuralNetwork(),
    "knn": NearestNeighbours(),
}

CORE_FAMILY_NAMES = ("logistic_regression", "random_forest", "gradient_boosting")
CORE_FAMILIES = {name: BASELINE_FAMILIES[name] for name in CORE_FAMILY_NAMES}


def with_max_forest_depth(
    learners: Mapping[str, Learner], depth: int | None
) -> dict[str, Learner]:
    """Return the learners with each random forest's ``max_depth`` set to ``depth``, or unchanged if it is None."""
    return {
        name: (
            replace(learner, max_depth=depth)
            if depth and isinstance(learner, RandomForest)
            else learner
        )
        for name, learner in learners.items()
    }
