"""DataFrame utilities, including size-limited collects and skew-aware joins."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.functions.sql import aliased_columns, quote
from holdfast.workspace import materialise

MAX_COLLECTED_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 << 20
MAX_HOT_KEYS = 2_000


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame, planned as a local relation, from driver-side data such as fitted values or report rows."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_bounded(
    df: DataFrame, description: str, limit: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect rows to the driver, raising ValueError instead of truncating if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}, but there are more.")
    return rows


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace or add columns in one projection, using whichever API needs fewer JVM round trips."""
    if 5 * len(expressions) < len(df.columns):
        return df.withColumns(
            {name: expr(expression) for name, expression in expressions.items()}
        )
    projection = {name: quote(name) for name in df.columns} | dict(expressions)
    return df.selectExpr(
        *(f"{expression} AS {quote(name)}" for name, expression in projection.items())
    )


class SkewAwareLookup:
    """A lookup table with one row per join key, for joining to a fact table that may be skewed.

    ``weight`` names the column holding the number of fact rows per key, and ``row_bytes`` is a SQL
    expression for the row size. A table of at most ``max_bytes`` is broadcast. Otherwise only its hot keys
    (at most ``MAX_HOT_KEYS``) are broadcast, and the remaining fact rows use a sort-merge join.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        weight: str,
        row_bytes: str = "64",
        max_bytes: int = MAX_BROADCAST_BYTES,
    ):
        self.table = materialise(table)
        self.keys = list(keys)
        totals = self.table.agg(
            *aliased_columns(size=f"sum({row_bytes})", facts=f"sum({weight})")
        ).collect()[0]
        self.is_empty = totals.size is None
        self.is_small = self.is_empty or totals.size <= min(
            max_bytes, MAX_BROADCAST_BYTES
        )
        self._is_hot = f"{weight} > {(totals.facts or 0) // MAX_HOT_KEYS}"

    def join(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``facts`` to the lookup table. Supports inner and left joins."""
        if self.is_small:
            return facts.join(broadcast(self.table), self.keys, how)
        hot_lookup = self.table.where(self._is_hot)
        non_skewed_facts = facts.join(
            broadcast(hot_lookup.select(self.keys)), self.keys, "left_anti"
        )
        return facts.join(broadcast(hot_lookup), self.keys).unionByName(
            non_skewed_facts.join(self.table.hint("merge"), self.keys, how)
        )
