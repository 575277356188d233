"""Column type and role inference: identify the key, label and feature columns."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import (
    BooleanType,
    DateType,
    FractionalType,
    IntegerType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from holdfast.functions.labels import LABEL_KEYWORD, parse_label
from holdfast.functions.sql import (
    array,
    finite_or_null,
    literal,
    aliased_columns,
    quote,
)
from holdfast.operators.quantiles import column_name

KEY = "row_id"
LABEL = "churn"

# Case-insensitive substrings that mark a column name as an identifier or a date.
ID_KEYWORDS = ("id", "customer", "account", "record", "number", "uuid", "guid")
DATE_KEYWORDS = ("date", "time", "created", "modified", "timestamp")

NEAR_UNIQUE_RATIO = 0.95

# The monthly customer value column, and its fallback for prepaid data.
VALUE_COLUMN = "monthly_charges"
FALLBACK_VALUE_COLUMN = "user_spendings"

KINDS = {
    "integer": IntegralType,
    "float": FractionalType,
    "text": StringType,
    "boolean": BooleanType,
    "timestamp": (TimestampType, TimestampNTZType, DateType),
}


def column_kinds(df: DataFrame) -> dict[str, str]:
    """Map each column to its kind: integer, float, text, boolean, timestamp or other."""
    return {
        field.name: next(
            (
                kind
                for kind, types in KINDS.items()
                if isinstance(field.dataType, types)
            ),
            "other",
        )
        for field in df.schema
    }


def columns_of_kind(
    df: DataFrame, *kinds: str, exclude: Collection[str] = ()
) -> list[str]:
    """Return the sorted names of the columns of the given kinds."""
    return sorted(
        name
        for name, kind in column_kinds(df).items()
        if kind in kinds and name not in exclude
    )


def measure_columns(df: DataFrame, label: str = LABEL) -> list[str]:
    """Return the sorted floating-point column names, excluding the key and label."""
    return columns_of_kind(df, "float", exclude=(KEY, label))


def numeric_columns(df: DataFrame, label: str = LABEL) -> list[str]:
    """Return the sorted integer and floating-point column names, excluding the key and label."""
    return columns_of_kind(df, "integer", "float", exclude=(KEY, label))


def category_columns(df: DataFrame, label: str = LABEL) -> list[str]:
    """Return the sorted text and boolean column names, excluding the key and label."""
    return columns_of_kind(df, "text", "boolean", exclude=(KEY, label))


def name_contains(name: str, keywords: Collection[str]) -> bool:
    """Return whether the lowercased name contains any of the keywords."""
    return any(keyword in name.lower() for keyword in keywords)


def find_label_column(columns: Sequence[str], label: str | None = None) -> str:
    """Return ``label`` if given, else the first column with "churn" in its name, else the last column."""
    if label is None:
        return next(
            (name for name in columns if name_contains(name, [LABEL_KEYWORD])),
            columns[-1],
        )
    if label not in columns:
        raise ValueError(f"The table has no label column {label!r}.")
    return label


def normalise_label(df: DataFrame, label: str) -> DataFrame:
    """Convert the label to an integer: 1 for churn keywords and true, 0 for other text and false.

    Whole numbers are unchanged. Nulls are preserved because they mean the outcome is not yet known.
    """
    quoted_label = quote(label)
    if isinstance(df.schema[label].dataType, IntegerType):
        return df
    if column_kinds(df)[label] == "text":
        return df.withColumn(label, expr(parse_label(quoted_label)))
    cast_sql = f"try_cast({quoted_label} AS INT)"
    return df.withColumn(
        label, expr(f"if({cast_sql} = double({quoted_label}), {cast_sql}, NULL)")
    )


def filter_labelled(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Return the rows whose label is 0 or 1."""
    return df.filter(f"{quote(label)} IN (0, 1)")


def with_value_column(
    df: DataFrame, name: str = VALUE_COLUMN, fallback: str = FALLBACK_VALUE_COLUMN
) -> DataFrame:
    """Add the monthly value column ``name`` from ``fallback`` if it is missing and the fallback exists."""
    if name in df.columns or fallback not in df.columns:
        return df
    return df.withColumn(name, col(quote(fallback)))


def missing_counts(df: DataFrame) -> DataFrame:
    """Return ``missing_count`` (null, NaN or infinite), ``missing_pct`` and ``table_rows`` for each column."""
    kinds = column_kinds(df)
    count_exprs = (
        f"count({finite_or_null(quote(name)) if kind == 'float' else quote(name)})"
        for name, kind in kinds.items()
    )
    return (
        df.agg(*aliased_columns(table_rows="count(*)", present=array(count_exprs)))
        .selectExpr("table_rows", "posexplode(present) AS (position, present)")
        .selectExpr(
            f"{column_name(df.columns)} AS column_name",
            "table_rows - present AS missing_count",
            "try_divide(100D * missing_count, table_rows) AS missing_pct",
            "table_rows",
        )
    )


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact ``distinct_count`` (including null) and ``is_near_unique`` for each given integer column."""
    long_df = df.selectExpr(
        f"posexplode(CAST({array(map(quote, columns))} AS ARRAY<BIGINT>)) AS (position, value)"
    )
    return (
        long_df.groupBy("position", "value")
        .agg(*aliased_columns(copies="count(*)"))
        .groupBy("position")
        .agg(
            *aliased_columns(
                distinct_count="count(*)",
                is_near_unique=f"count(*) > {NEAR_UNIQUE_RATIO} * sum(copies)",
            )
        )
        .selectExpr(
            f"{column_name(columns)} AS column_name", "distinct_count", "is_near_unique"
        )
    )


def near_unique_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the given integer columns whose ratio of distinct values to rows exceeds ``NEAR_UNIQUE_RATIO``."""
    if not columns:
        return []
    return [
        row.column_name
        for row in distinct_counts(df, columns).filter("is_near_unique").collect()
    ]


def quantity_columns(df: DataFrame, label: str = LABEL) -> list[str]:
    """Return the sorted numeric column names, excluding integers that have ID-like names or are near-unique."""
    integer_columns = columns_of_kind(df, "integer", exclude=(KEY, label))
    candidates = [
        name for name in integer_columns if not name_contains(name, ID_KEYWORDS)
    ]
    return sorted(
        {*measure_columns(df, label), *candidates}
        - set(near_unique_columns(df, candidates))
    )


def infer_roles_from_names(
    columns: Sequence[str],
    label: str,
    exclude: Collection[str] = (),
    keep: Collection[str] = (),
) -> dict[str, str | None]:
    """Map each column to the role inferred from its name, or None if the role depends on its values.

    Keywords match as substrings, so ``user_lifetime`` is treated as a date; list such columns in ``keep``.
    """

    def infer_role(name: str) -> str | None:
        rules = {
            "key": name == KEY,
            "label": name == label,
            "feature": name in keep,
            "excluded": name in exclude,
            "id_name": name_contains(name, ID_KEYWORDS),
            "date_name": name_contains(name, DATE_KEYWORDS),
        }
        return next((role for role, matches in rules.items() if matches), None)

    return {name: infer_role(name) for name in columns}


def column_roles(
    df: DataFrame,
    label: str | None = None,
    exclude: Collection[str] = (),
    keep: Collection[str] = (),
) -> DataFrame:
    """Return each column's kind, role, missing-value statistics and, for integers, distinct count."""
    roles = infer_roles_from_names(
        df.columns, find_label_column(df.columns, label), exclude, keep
    )
    position_sql = f"array_position({literal(df.columns)}, column_name) - 1"
    fallback_role_sql = "if(is_near_unique, 'near_unique', 'feature')"
    return (
        missing_counts(df)
        .join(
            distinct_counts(df, columns_of_kind(df, "integer")), "column_name", "left"
        )
        .selectExpr(
            "column_name",
            f"{column_name(list(column_kinds(df).values()), position_sql)} AS kind",
            f"coalesce({column_name(list(roles.values()), position_sql)}, {fallback_role_sql}) AS role",
            "missing_count",
            "missing_pct",
            "distinct_count",
        )
    )


def find_unusable_columns(
    df: DataFrame, label: str, exclude: Collection[str] = (), keep: Collection[str] = ()
) -> dict[str, str]:
    """Map each column that is not a key, label or feature to the role that excludes it.

    Only integer columns whose role cannot be inferred from their name are scanned.
    """
    roles = infer_roles_from_names(df.columns, label, exclude, keep)
    unresolved_columns = [
        name for name in columns_of_kind(df, "integer") if roles[name] is None
    ]
    roles |= dict.fromkeys(near_unique_columns(df, unresolved_columns), "near_unique")
    return {
        name: role
        for name, role in roles.items()
        if role not in (None, "key", "label", "feature")
    }
