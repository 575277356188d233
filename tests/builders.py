"""Test data builders and brute-force reference metrics."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def frame(spark: SparkSession, **columns: object) -> DataFrame:
    """Create a DataFrame from the given columns with a zero-based ``row_id``. A matrix becomes an array column."""
    arrays = {
        name: pa.array(v.tolist() if isinstance(v, np.ndarray) else v)
        for name, v in columns.items()
    }
    row_ids = np.arange(len(next(iter(arrays.values()))))
    return spark.createDataFrame(pa.table({"row_id": row_ids, **arrays}))


def column(df: DataFrame, name: str) -> np.ndarray:
    """Collect a column in ``row_id`` order. An array column becomes a matrix."""
    return np.array(
        df.select("row_id", name).toArrow().sort_by("row_id")[name].to_pylist()
    )


def roc_auc(
    labels: np.ndarray, scores: np.ndarray, weights: np.ndarray | None = None
) -> float:
    """Compute ROC AUC by comparing every churned row with every retained row."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    weights = np.ones(len(labels)) if weights is None else weights.astype(float)
    concordance = (np.sign(scores[labels == 1, None] - scores[labels == 0]) + 1) / 2
    pos_weights = weights[labels == 1]
    neg_weights = weights[labels == 0]
    return (
        pos_weights
        @ concordance
        @ neg_weights
        / (pos_weights.sum() * neg_weights.sum())
    )


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Compute the Euclidean distance matrix between two sets of points."""
    return np.linalg.norm(points[:, None] - other_points[None], axis=2)


def make_customers(num_rows: int = 500, seed: int = 42) -> pd.DataFrame:
    """Generate synthetic customers whose churn follows a known logistic model that is independent of ``noise``."""
    rng = np.random.default_rng(seed)
    table = pd.DataFrame(
        {
            "customer_no": rng.permutation(num_rows) + 1000,
            "calls": rng.normal(size=num_rows),
            "inactive_days": rng.normal(size=num_rows),
            "noise": rng.normal(size=num_rows),
            "plan": rng.choice(["A", "B", "C"], num_rows),
            "roaming": rng.random(num_rows) < 0.5,
            "balance": rng.uniform(0, 100, num_rows),
            "complaints": rng.poisson(5, num_rows),
        }
    )
    log_odds = (
        -1.5
        - 1.5 * table.calls
        + 2 * table.inactive_days
        + 0.7 * (table.plan == "A")
        + 0.01 * table.balance
    )
    table["churn"] = (rng.random(num_rows) < 1 / (1 + np.exp(-log_odds))).astype(int)
    table.loc[::25, "balance"] = np.nan
    return table


def to_arff(table: pd.DataFrame) -> str:
    """Serialise the table to ARFF, declaring strings, booleans and the label as nominal attributes."""
    declarations = [
        (
            f"@ATTRIBUTE {name} NUMERIC"
            if values.dtype.kind in "if" and name != "churn"
            else f"@ATTRIBUTE {name} {{{', '.join(map(str, values.unique()))}}}"
        )
        for name, values in table.items()
    ]
    records = table.to_csv(header=False, index=False, na_rep="?")
    return "\n".join(["@RELATION customers", *declarations, "@DATA", records])
