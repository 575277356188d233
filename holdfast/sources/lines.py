"""Read raw export files into a DataFrame of ``(file_name, line_no, line_text)``.

Each export has its own schema, so the parsers work on lines and join each one to its file's layout.
This avoids collecting a whole file into a single task.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from holdfast import files
from holdfast.functions.labels import LABEL_KEYWORD
from holdfast.functions.sql import literal, aliased_columns
from holdfast.functions.text import trim_whitespace
from holdfast.operators.frames import SkewAwareLookup
from holdfast.workspace import materialise

# One-based position of the label column: the first whose name contains "churn", otherwise the last.
LABEL_POSITION = (
    f"int(coalesce(nullif(array_position(transform(names, name -> contains(lower(name), {literal(LABEL_KEYWORD)})),"
    " true), 0), size(names)))"
)

_URI_PREFIX_PATTERN = r"^[^:/]+:(?://[^/]*)?+"


def find_common_folder(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return the deepest common folder of the given files, folders or glob patterns, with a trailing slash."""
    literal_prefixes = (
        re.split(r"[*?\[{]", f"{files.qualify_path(spark, path)}/")[0] for path in paths
    )
    folder = posixpath.commonprefix(list(literal_prefixes)).rpartition("/")[0]
    return f"{folder.rpartition('/')[0] if files.is_file(spark, f'{folder}/') else folder}/"


def relative_path_sql(folder: str) -> str:
    """Build SQL for the input file's path relative to a folder returned by ``find_common_folder``."""
    depth = re.sub(_URI_PREFIX_PATTERN, "", folder).count("/")
    encoded_path_sql = f"regexp_replace(_metadata.file_path, {literal(f'{_URI_PREFIX_PATTERN}(?:[^/]*/){{{depth}}}')}, '')"
    return f"url_decode(replace({encoded_path_sql}, '+', '%2B'))"


def read_lines(
    spark: SparkSession, paths: str | Sequence[str], folder: str | None = None
) -> DataFrame:
    """Read text files, recursing into folders, and number the lines from 1 within each file.

    ``file_name`` is relative to ``folder`` (by default the common folder of ``paths``), so files with the same
    name in different folders stay distinct. Large files are read in multiple blocks, so lines are numbered
    within each block and offset by the line counts of the preceding blocks.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw_df = materialise(
        spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).selectExpr(
            f"{relative_path_sql(folder or find_common_folder(spark, paths))} AS file_name",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS serial",
            "value AS line_text",
        )
    )
    line_offset_sql = (
        "sum(line_count) OVER (PARTITION BY file_name ORDER BY block) - line_count"
    )
    block_offsets_df = (
        raw_df.groupBy("file_name", "block")
        .agg(*aliased_columns(line_count="count(*)", first_serial="min(serial)"))
        .selectExpr("*", f"{line_offset_sql} AS earlier_lines")
    )
    joined_df = SkewAwareLookup(
        block_offsets_df, ["file_name", "block"], "line_count", "64 + length(file_name)"
    ).join(raw_df)
    return joined_df.selectExpr(
        "file_name", "earlier_lines + serial - first_serial + 1 AS line_no", "line_text"
    )


def trim_lines(lines_df: DataFrame) -> DataFrame:
    """Trim each line into a ``text`` column, which is null for blank lines."""
    return lines_df.selectExpr(
        "file_name", "line_no", f"nullif({trim_whitespace('line_text')}, '') AS text"
    )


def build_file_lookup(layouts_df: DataFrame) -> SkewAwareLookup:
    """Build a skew-aware lookup for joining per-file rows to lines, weighted by ``line_count``."""
    return SkewAwareLookup(
        layouts_df,
        ["file_name"],
        weight="line_count",
        row_bytes="2 * length(to_json(struct(*)))",
    )
