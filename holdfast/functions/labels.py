"""Definition of the positive (churn) class for labels and predictions."""

from __future__ import annotations

from holdfast.functions.sql import literal

# String labels that indicate churn. Matching is exact, so "YES" and " yes" are treated as not churned.
POSITIVE_LABEL_VALUES = ("1", "yes", "true", "Yes", "True")

# If no label column is specified, a column whose name contains this keyword is used.
LABEL_KEYWORD = "churn"


def parse_label(label_expr: str) -> str:
    """Return SQL that maps a positive label value to 1, any other string to 0, and null to null."""
    return f"int({label_expr} IN ({', '.join(map(literal, POSITIVE_LABEL_VALUES))}))"


def predicted_class(probability: str = "probability") -> str:
    """Return SQL that evaluates to 1 if the churn probability exceeds 0.5, and 0 otherwise."""
    return f"int({probability} > 0.5D)"
