"""Spark MLlib classifiers: random forest, neural network and a wrapper for custom estimators."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import (
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from holdfast.features.scaling import FEATURES_COL
from holdfast.features.stage import Stage
from holdfast.functions.randomness import row_hash
from holdfast.models.network import fit_networks
from holdfast.models.training import NO_FOLD, FitSpec, Learner, TrainingSet
from holdfast.models.trees import TreeModel, TreeEnsemble, collect_nodes
from holdfast.operators.columns import KEY
from holdfast.operators.quantiles import column_name
from holdfast.workspace import make_scratch_path

FOREST_DEPTH = 10
MAX_MLLIB_NETWORK_ROWS = 100_000

_COLUMN_PARAMS = {
    "featuresCol": "_vector",
    "labelCol": "label",
    "probabilityCol": "_chances",
}
_UNUSED_OUTPUT_PARAMS = {"predictionCol": "_predicted", "rawPredictionCol": "_raw"}


@dataclass(eq=False)
class SparkModel(Stage):
    """Adapts a fitted probabilistic MLlib classifier to this package's input and output columns."""

    model: Transformer

    def _transform(self, df: DataFrame) -> DataFrame:
        scored_df = self.model.transform(
            df.withColumn("_vector", array_to_vector(FEATURES_COL))
        )
        probability = vector_to_array(col("_chances"))[1]
        return scored_df.withColumn("probability", probability).drop(
            "_vector", "_chances", *_UNUSED_OUTPUT_PARAMS.values()
        )

    def save_state(self, spark: SparkSession, folder: str) -> dict:
        PipelineModel([self.model]).save(f"{folder}/fitted")
        return {}

    @classmethod
    def from_state(cls, spark: SparkSession, folder: str, state: dict) -> SparkModel:
        return cls(PipelineModel.load(f"{folder}/fitted").stages[0])


class ForestModel(SparkModel):
    """Fitted random forest. The predicted probability is the leaf churn rate averaged over all trees."""

    @property
    def node_count(self) -> int:
        """Total number of nodes across all trees."""
        return self.model.totalNumNodes

    def importances(self) -> np.ndarray:
        """Return each feature's share of the Gini impurity reduction, averaged over the trees."""
        return self.model.featureImportances.toArray()

    def as_trees(self, spark: SparkSession, names: list[str]) -> TreeModel:
        """Convert the forest to a ``TreeModel``. It is saved first because MLlib only exposes nodes in a saved model."""
        folder = make_scratch_path(spark, "forest")
        self.model.save(folder)
        nodes_df = (
            spark.read.parquet(f"{folder}/data")
            .selectExpr(
                "treeID",
                "nodeData.*",
                "nodeData.impurityStats[0] + nodeData.impurityStats[1] AS drawn",
            )
            .selectExpr(
                "treeID AS tree_no",
                "id AS node_no",
                "leftChild < 0 AS is_leaf",
                f"coalesce({column_name(names, 'split.featureIndex')}, '') AS feature",
                "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
                "false AS missing_left",
                "leftChild AS left_no",
                "rightChild AS right_no",
                "if(is_leaf, impurityStats[1] / drawn, 0D) AS leaf_value",
                "if(is_leaf, 0D, gain * drawn) AS gain",
                "bigint(drawn) AS cover",
            )
        )
        return TreeModel(
            TreeEnsemble.from_nodes(
                collect_nodes(nodes_df), names, intercept=0.0, averaged=True
            )
        )


def _to_mllib_input(training: TrainingSet, held_out: int) -> DataFrame:
    """Return the training rows in MLlib format. Column metadata avoids a scan for the class and feature counts."""
    return training.rows(held_out).select(
        KEY,
        array_to_vector(FEATURES_COL).alias(
            "_vector", metadata={"ml_attr": {"num_attrs": len(training.names)}}
        ),
        expr("double(label)").alias(
            "label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}}
        ),
    )


@dataclass(frozen=True)
class SparkLearner(Learner):
    """Wraps any probabilistic ``pyspark.ml`` classifier for use in suites, cross-validation and stacking."""

    estimator: Estimator

    def fit(self, training: TrainingSet, held_out: int = NO_FOLD) -> SparkModel:
        param_map = {
            self.estimator.getParam(name): column
            for name, column in (_COLUMN_PARAMS | _UNUSED_OUTPUT_PARAMS).items()
        }
        return SparkModel(
            self.estimator.fit(_to_mllib_input(training, held_out), param_map)
        )


@dataclass(frozen=True)
class RandomForest(Learner):
    """Random forest trained on bootstrap samples. ``split_features`` is 'sqrt', 'log2' or a fraction such as '0.3'.

    ``max_depth`` (at most 30) bounds the model size, which would otherwise grow with the training data.
    """

    trees: int = 100
    max_depth: int = FOREST_DEPTH
    min_leaf_rows: int = 1
    split_features: str = "sqrt"

    most_at_once = 3

    def fit(self, training: TrainingSet, held_out: int = NO_FOLD) -> ForestModel:
        estimator = RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy=self.split_features,
            cacheNodeIds=True,
            seed=training.seed,
            **_COLUMN_PARAMS,
            **_UNUSED_OUTPUT_PARAMS,
        )
        return ForestModel(estimator.fit(_to_mllib_input(training, held_out)))


@dataclass(frozen=True)
class NeuralNetwork(Learner):
    """Multilayer perceptron with sigmoid activations, trained with L-BFGS on log loss.

    MLlib's implementation has no regularisation and overfits without early stopping. A trial fit therefore runs
    ``stint`` iterations at a time until the loss on a 10% validation split stops improving. The network is then
    refitted from scratch on all training rows for the best iteration count. Above ``MAX_MLLIB_NETWORK_ROWS``
    rows, training is delegated to ``fit_networks``, which follows the same procedure.
    """

    hidden_layers: tuple[int, ...] = (100, 50)
    max_iterations: int = 200
    stint: int = 20

    @classmethod
    def fit_together(
        cls, training: TrainingSet, fits: Sequence[FitSpec]
    ) -> list[Transformer]:
        if training.size() > MAX_MLLIB_NETWORK_ROWS:
            return fit_networks(training, fits)
        return super().fit_together(training, fits)

    def fit(self, training: TrainingSet, held_out: int = NO_FOLD) -> Transformer:
        if training.size() > MAX_MLLIB_NETWORK_ROWS:
            return super().fit(training, held_out)
        df = _to_mllib_input(training, held_out)
        is_validation = f"pmod({row_hash(KEY, training.seed, 'early stop')}, 10) = 0"
        layers = [len(training.names), *self.hidden_layers, 2]
        estimator = MultilayerPerceptronClassifier(
            layers=layers, seed=training.seed, **_COLUMN_PARAMS, **_UNUSED_OUTPUT_PARAMS
        )

        trial_estimator = estimator.copy()
        iterations = 0
        best_loss = math.inf
        while iterations < self.max_iterations:
            round_iterations = min(self.stint, self.max_iterations - iterations)
            model = trial_estimator.setMaxIter(round_iterations).fit(
                df.filter(f"NOT {is_validation}")
            )
            scored_df = model.transform(df.filter(is_validation)).withColumn(
                "chances", vector_to_array("_chances")
            )
            loss = (
                scored_df.selectExpr(
                    "avg(-ln(greatest(get(chances, int(label)), 1e-15)))"
                ).collect()[0][0]
                or 0.0
            )
            if loss >= best_loss:
                break
            iterations = iterations + round_iterations
            best_loss = loss
            trial_estimator.setInitialWeights(model.weights)
        return SparkModel(estimator.setMaxIter(iterations).fit(df))
