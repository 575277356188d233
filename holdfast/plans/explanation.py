"""Explainability job for the latest saved model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from holdfast.explain import tree_shapley
from holdfast.explain.dependence import partial_dependence
from holdfast.explain.records import with_attributions, with_exposed_trees
from holdfast.explain.shuffling import auc_lost_by_shuffling, metric_lost_by_shuffling
from holdfast.features.engineering import split_preparation
from holdfast.features.scaling import FEATURES_COL
from holdfast.functions.randomness import DEFAULT_SEED
from holdfast.functions.sql import literal, aliased_columns
from holdfast.models.trees import TreeModel
from holdfast.operators.columns import KEY, LABEL, filter_labelled, measure_columns
from holdfast.operators.quantiles import column_name
from holdfast.plans import outputs
from holdfast.sources.report_folder import ReportFolder
from holdfast.sources.saved_models import TREE_FAMILIES, SavedModels
from holdfast.sources.stores import ModelStore
from holdfast.sources.tables import load_customers
from holdfast.workspace import materialise, temporaries, run_concurrently

NUM_DEPENDENCE_FEATURES = 10
NUM_CURVE_FEATURES = 5
NUM_EXPLAINED_ROWS = 5


@dataclass(frozen=True)
class _ExplanationContext:
    """The classifier to explain, the labelled rows with their ``features`` column, and the feature names."""

    name: str
    model: Transformer
    rows: DataFrame
    names: list[str]


def run_explanation(
    spark: SparkSession,
    model_folder: str,
    data_path: str,
    report_folder: str,
    label: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute Shapley values and permutation importance on all labelled rows, and write the reports.

    ``model_folder`` holds either model tables (the latest tree model is explained) or a model store written
    by the training jobs (the latest model of any type is explained). Returns one row per feature.
    """
    reports = ReportFolder(spark, report_folder)
    customers = filter_labelled(
        load_customers(spark, data_path, label, spread=True, reports=reports)
    )
    context = _load_explanation_context(spark, model_folder, customers)
    model = context.model
    features_df = context.rows
    feature_names = context.names

    importances, *_ = run_concurrently(
        spark,
        lambda: materialise(_compute_permutation_importances(context, seed)),
        lambda: _write_interactions(reports, context),
        lambda: outputs.write_explanations(
            reports, features_df, model, feature_names, NUM_EXPLAINED_ROWS
        ),
    )

    ranked_importances = importances.orderBy(
        desc("importance_mean"), "feature"
    ).collect()
    reports.write_csv("permutation_importance", importances.columns, ranked_importances)
    top_features = [row.feature for row in ranked_importances[:NUM_DEPENDENCE_FEATURES]]
    mean_abs_shapley, _ = run_concurrently(
        spark,
        lambda: _write_shapley_values(reports, context, top_features),
        lambda: reports.write_summary(
            "partial_dependence",
            partial_dependence(
                features_df, model, feature_names, top_features[:NUM_CURVE_FEATURES]
            ),
        ),
    )
    return importances.join(mean_abs_shapley, "feature", "left").selectExpr(
        "feature",
        f"{literal(context.name)} AS model",
        "mean_abs_shapley",
        "row_number() OVER (ORDER BY mean_abs_shapley DESC, feature) AS shapley_rank",
        "importance_mean",
        "importance_std",
    )


def _load_explanation_context(
    spark: SparkSession, model_folder: str, customers: DataFrame
) -> _ExplanationContext:
    saved_models = SavedModels(spark, model_folder)
    if saved_models.catalogue:
        model_name = saved_models.latest(TREE_FAMILIES)
        loaded = saved_models.load([model_name], measure_columns(customers))
        model = loaded.models[model_name]
        features_df = loaded.with_features(customers)
        feature_names = loaded.columns
    else:
        store = ModelStore(spark, model_folder)
        version = store.latest()
        preprocessor, feature_names, classifier = split_preparation(store.load(version))
        model_name = version.name
        features_df = preprocessor.transform(customers)
        model = with_exposed_trees(spark, classifier, feature_names)
    return _ExplanationContext(
        model_name,
        model,
        materialise(features_df.select(KEY, LABEL, FEATURES_COL)),
        feature_names,
    )


def _compute_permutation_importances(
    context: _ExplanationContext, seed: int
) -> DataFrame:
    if isinstance(context.model, TreeModel):
        return auc_lost_by_shuffling(
            context.rows, context.model.scorer, context.names, seed=seed
        ).drop("baseline_auc")
    return metric_lost_by_shuffling(
        context.rows, context.model, context.names, seed=seed
    )


def _write_shapley_values(
    reports: ReportFolder, context: _ExplanationContext, top_features: list[str]
) -> DataFrame:
    """Write per-row Shapley values for the top features and return every feature's mean absolute Shapley value."""
    feature_names = context.names
    with temporaries() as materialise_temp:
        attributions = materialise_temp(
            with_attributions(context.rows, context.model, population=context.rows)
        )
        top_attributions = tree_shapley.long_attributions(
            attributions,
            feature_names,
            list(map(feature_names.index, top_features)),
            KEY,
        )
        reports.write_table("shapley_dependence", top_attributions)
        return materialise(
            attributions.selectExpr("posexplode(shapley) AS (position, value)")
            .groupBy("position")
            .agg(*aliased_columns(mean_abs_shapley="avg(abs(value))"))
            .selectExpr(f"{column_name(feature_names)} AS feature", "mean_abs_shapley")
        )


def _write_interactions(reports: ReportFolder, context: _ExplanationContext) -> None:
    if isinstance(context.model, TreeModel):
        top_interactions = tree_shapley.top_partners(
            tree_shapley.interaction_strengths(context.rows, context.model.scorer)
        )
        reports.write_summary(
            "top_interactions", top_interactions.orderBy("feature", "partner_rank")
        )
