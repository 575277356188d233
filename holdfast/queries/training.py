"""Queries that fit, tune, validate and save classifiers on subscriber measures."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from holdfast.features.scaling import (
    FEATURES_COL,
    build_feature_vector,
    fit_feature_vector,
)
from holdfast.features.stage import chain
from holdfast.functions.labels import predicted_class
from holdfast.functions.sql import literal
from holdfast.models.ensembles import stacking_combiner
from holdfast.models.families import (
    BASELINE_FAMILIES,
    CORE_FAMILIES,
    CORE_FAMILY_NAMES,
    ENSEMBLE_FAMILIES,
)
from holdfast.models.knn import neighbour_votes
from holdfast.models.scoring import probability_column, side_by_side_scorer
from holdfast.models.training import Learner, TrainingSet, fit_models
from holdfast.models.trees import TreeModel
from holdfast.models.tuning import Budget
from holdfast.models.validation import auc_intervals, cross_fit, cross_validate
from holdfast.operators.columns import KEY, LABEL, filter_labelled
from holdfast.operators.quantiles import quantile_selector, describe_columns
from holdfast.operators.sampling import stratified_folds, train_test_split
from holdfast.plans.exploration import TOP_FEATURES, forest_ranking
from holdfast.plans.scoring import score_table
from holdfast.plans.training import tune_family, validation_split
from holdfast.queries.inputs import (
    SUBSCRIBERS,
    create_report_folder,
    load_subscribers,
    load_subscribers_and_measures,
)
from holdfast.sources.stores import ModelStore
from holdfast.sources.tables import table_path
from holdfast.workspace import map_concurrently, make_scratch_path


def _prepare_training_data(
    spark: SparkSession, data_dir: str, standardise: bool
) -> tuple[DataFrame, list[str]]:
    """Split labelled subscribers into train and test, and add ``features`` using training statistics only."""
    subscribers_df, measures = load_subscribers_and_measures(spark, data_dir)
    split_df = train_test_split(filter_labelled(subscribers_df))
    vectoriser = fit_feature_vector(
        split_df.filter("split = 'train'"), measures, standardise=standardise
    )
    return (
        vectoriser.transform(split_df).select(KEY, LABEL, "split", FEATURES_COL),
        measures,
    )


def _fit_and_score(
    spark: SparkSession, data_dir: str, learner: Learner, standardise: bool
) -> DataFrame:
    features_df, measures = _prepare_training_data(spark, data_dir, standardise)
    with TrainingSet(features_df.filter("split = 'train'"), measures) as training_set:
        model = learner.fit(training_set)
    if isinstance(model, TreeModel):
        create_report_folder(spark).write_table(
            "tree_nodes", model.scorer.node_table(spark)
        )
    return model.transform(features_df).selectExpr(
        KEY, LABEL, "split", "probability", f"{predicted_class()} AS prediction"
    )


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic regression baseline and return train and test scores."""
    return _fit_and_score(
        spark, data_dir, BASELINE_FAMILIES["logistic_regression"], standardise=True
    )


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest and return train and test scores."""
    return _fit_and_score(
        spark, data_dir, ENSEMBLE_FAMILIES["random_forest"], standardise=False
    )


def fit_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit first-order gradient boosting and return train and test scores."""
    return _fit_and_score(
        spark, data_dir, BASELINE_FAMILIES["gradient_boosting"], standardise=False
    )


def fit_newton_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit regularised second-order boosting, write its trees and gains, and return train and test scores."""
    return _fit_and_score(
        spark, data_dir, BASELINE_FAMILIES["newton_boosting"], standardise=False
    )


def fit_leafwise_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit leaf-wise boosting, write its trees and gains, and return train and test scores."""
    return _fit_and_score(
        spark, data_dir, BASELINE_FAMILIES["leafwise_boosting"], standardise=False
    )


def fit_kernel_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an SVM with a Gaussian (RBF) kernel and return train and test scores."""
    return _fit_and_score(spark, data_dir, ENSEMBLE_FAMILIES["svm"], standardise=True)


def fit_neural_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a neural network with two hidden layers and return train and test scores."""
    return _fit_and_score(spark, data_dir, ENSEMBLE_FAMILIES["mlp"], standardise=True)


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each unlabelled subscriber's churn probability from its five nearest labelled neighbours."""
    subscribers_df, measures = load_subscribers_and_measures(spark, data_dir)
    distributions = zip(
        measures,
        describe_columns(
            filter_labelled(subscribers_df), measures, quantile_selector(0.5)
        ),
    )
    scaled_df = build_feature_vector(
        {name: stats for name, stats in distributions if stats.varies}
    ).transform(subscribers_df)
    labelled_df = filter_labelled(scaled_df).selectExpr(
        KEY, FEATURES_COL, f"{LABEL} AS label"
    )
    votes_df = neighbour_votes(
        labelled_df,
        scaled_df.filter(f"({LABEL} IN (0, 1)) IS NOT TRUE").select(KEY, FEATURES_COL),
    )
    return votes_df.selectExpr(
        KEY, "probability", f"{predicted_class()} AS prediction", "nearest_distance"
    )


def forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the measures by random forest feature importance (share of impurity reduction)."""
    subscribers_df, measures = load_subscribers_and_measures(spark, data_dir)
    imputed_df = fit_feature_vector(
        filter_labelled(subscribers_df), measures, standardise=False
    ).transform(subscribers_df)
    return forest_ranking(imputed_df, measures).selectExpr(
        "*", f"importance_rank <= {TOP_FEATURES} AS is_top"
    )


def _tune(
    spark: SparkSession, data_dir: str, family: str, budget: Budget, standardise: bool
) -> DataFrame:
    subscribers_df, measures = load_subscribers_and_measures(spark, data_dir)
    train_df, validation_df = validation_split(
        train_test_split(filter_labelled(subscribers_df)).filter("split = 'train'")
    )
    vectoriser = fit_feature_vector(train_df, measures, standardise=standardise)
    prepared_dfs = map(vectoriser.transform, (train_df, validation_df))
    tuning_result = tune_family(
        *prepared_dfs, measures, family, budget=budget, fixed=["min_split_rows"]
    )
    report_folder = create_report_folder(spark)
    ModelStore(spark, f"{report_folder.path}/models").save(
        family, chain(vectoriser, tuning_result.model)
    )
    report_folder.write_json("tuning", {"family": family, **tuning_result.summary()})
    return tuning_result.table(spark)


def tune_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune logistic regression regularisation, save the best model and return the trials."""
    return _tune(
        spark,
        data_dir,
        "logistic_regression",
        Budget(seconds=math.inf),
        standardise=True,
    )


def tune_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the boosting model's size, learning rate and subsampling, save the best model and return the trials."""
    return _tune(spark, data_dir, "gradient_boosting", Budget(), standardise=False)


def cv_auc_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate three classifiers on five folds; return ROC AUC per fold, its mean and a 95% interval."""
    subscribers_df, measures = load_subscribers_and_measures(spark, data_dir)
    return auc_intervals(
        cross_validate(
            subscribers_df,
            lambda train_df: fit_feature_vector(train_df, measures),
            CORE_FAMILIES,
        )
    )


def stacking_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack three classifiers with a regression meta-learner and return base and stacked probabilities.

    Base model probabilities are out-of-fold for training rows.
    """
    features_df, measures = _prepare_training_data(spark, data_dir, standardise=True)
    with TrainingSet(
        stratified_folds(features_df.filter("split = 'train'")), measures
    ) as training_set:
        base_fits = cross_fit(
            training_set, {name: ENSEMBLE_FAMILIES[name] for name in CORE_FAMILY_NAMES}
        )
    train_df = base_fits.out_of_fold.selectExpr(
        "* EXCEPT (label)", f"label AS {LABEL}", "'train' AS split"
    )
    test_df = (
        side_by_side_scorer(base_fits.models)
        .transform(features_df.filter("split = 'test'"))
        .drop(FEATURES_COL)
    )
    stacked_df = stacking_combiner(base_fits).transform(
        train_df.unionByName(test_df, allowMissingColumns=True)
    )
    short_names = dict(zip(CORE_FAMILY_NAMES, ("logistic", "forest", "boosting")))
    alias_exprs = (
        f"{probability_column(name)} AS {probability_column(alias)}"
        for name, alias in short_names.items()
    )
    return stacked_df.selectExpr(
        KEY, LABEL, "split", "fold", *alias_exprs, "probability"
    )


def model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every subscriber with two models, before and after a save/load round trip."""
    subscribers_df, measures = load_subscribers_and_measures(spark, data_dir)
    vectoriser = fit_feature_vector(filter_labelled(subscribers_df), measures)
    learners = {
        name: BASELINE_FAMILIES[name]
        for name in ("random_forest", "logistic_regression")
    }
    with TrainingSet(vectoriser.transform(subscribers_df), measures) as training_set:
        models = fit_models(training_set, learners)
    store = ModelStore(spark, make_scratch_path(spark, "models"))
    for name, model in models.items():
        store.save(name, chain(vectoriser, model))

    reloaded_models = {
        f"reloaded_{name}": model
        for name, model in zip(models, map_concurrently(spark, store.load, models))
    }
    scorer = chain(
        vectoriser, side_by_side_scorer(models), side_by_side_scorer(reloaded_models)
    )
    probability_columns = {name: probability_column(name) for name in models}
    stack_args = ", ".join(
        f"{literal(name)}, {column}, reloaded_{column}"
        for name, column in probability_columns.items()
    )
    is_latest_expr = f"model = {literal(store.latest().name)} AS is_latest"
    return (
        scorer.transform(load_subscribers(spark, data_dir, spread=True))
        .selectExpr(
            KEY,
            f"stack({len(models)}, {stack_args}) AS (model, probability, reloaded_probability)",
        )
        .selectExpr("model", KEY, is_latest_expr, "probability", "reloaded_probability")
    )


def score_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every subscriber with every saved model and write the scores to a table."""
    return score_table(
        spark,
        data_dir,
        table_path(data_dir, SUBSCRIBERS),
        make_scratch_path(spark, "scores"),
    )
