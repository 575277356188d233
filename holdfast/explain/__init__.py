"""Model explainability: Shapley values, feature importances, dependence curves and per-customer reports."""
