"""Tests for file sources, report directories and stores. All files, including the corrupt ones, are synthetic."""

from __future__ import annotations

import json
from math import inf, nan
from pathlib import Path

import pandas as pd
import pytest

from holdfast.features.scaling import fit_feature_vector
from holdfast.features.stage import chain
from holdfast.models.linear import LinearModel
from holdfast.operators.sampling import train_test_split
from holdfast.plans.ingestion import ingest_arff, ingest_arff_leniently, ingest_csv
from holdfast.sources.arff import parse_arff
from holdfast.sources.delimited import parse_csv
from holdfast.sources.lines import read_lines
from holdfast.sources.mixed import folder_churn_rates
from holdfast.sources.snapshots import BucketedTable, upsert
from holdfast.sources.stores import ModelStore, SplitStore, StoreError
from holdfast.sources.tables import load_customers
from tests.builders import to_arff, make_customers, frame
from tests.comparison import assert_same_rows, get_physical_plan


def test_explicit_csv_schema_overrides_inference_and_rejects_type_mismatches(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text("code,amount,calls\n007,1,3\n008,n/a,4\n009,2,\n")
    parsed = parse_csv(
        read_lines(spark, str(tmp_path)), schema="code STRING, amount DOUBLE"
    )
    df = parsed.typed_table().drop("file_name")
    assert df.dtypes[1:] == [
        ("code", "string"),
        ("amount", "double"),
        ("calls", "bigint"),
    ]
    assert sorted(map(tuple, df.collect())) == [
        (2, "007", 1.0, 3),
        (4, "009", 2.0, None),
    ]


@pytest.mark.parametrize("name", ["table.csv", "table.parquet", "unnamed"])
def test_load_customers_is_consistent_across_formats(spark, tmp_path, name):
    source_pdf = make_customers(40).rename(columns={"churn": "Has_Churned"})
    source_pdf.to_csv(tmp_path / "table.csv", index=False)
    source_pdf.to_parquet(tmp_path / "table.parquet")
    (tmp_path / "unnamed").write_text(to_arff(source_pdf))
    candidate_paths = [str(tmp_path / "absent.csv"), str(tmp_path / name)]
    loaded_pdf = load_customers(spark, candidate_paths).toPandas().sort_values("row_id")
    assert loaded_pdf.row_id.is_unique and list(loaded_pdf.churn) == list(
        source_pdf.Has_Churned
    )
    assert list(loaded_pdf.balance) == pytest.approx(
        list(source_pdf.balance), nan_ok=True
    )


def test_csv_supports_multiline_fields(spark, tmp_path):
    notes = ['said "no"\nand left', "plain"]
    pd.DataFrame({"note": notes, "churn": ["Yes", "No"]}).to_csv(
        tmp_path / "notes.csv", index=False
    )
    rows = load_customers(spark, str(tmp_path / "notes.csv")).drop("row_id").collect()
    assert rows == [(notes[0], 1), (notes[1], 0)]


def test_load_error_lists_all_candidate_paths(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match=r"(?s)one\.csv.*two"):
        load_customers(spark, [str(tmp_path / "one.csv"), str(tmp_path / "two")])


def test_split_store_is_reused_unless_corrupt_or_incomplete(spark, tmp_path):
    notes = ["", None, 'a "b"\nc', " é ", "x"]
    df = frame(
        spark, x=[nan, None, inf, -0.0, 1.5] * 4, note=notes * 4, churn=[0, 0, 0, 1] * 5
    )
    store = SplitStore(spark, str(tmp_path))
    build_calls = []
    split_df = train_test_split(df)

    def load():
        return store.load_or_build(lambda: build_calls.append(1) or split_df).toArrow()

    assert_same_rows(load(), split_df.toArrow())
    load()
    assert len(build_calls) == 1

    for part_file in (tmp_path / "sets" / "split=train").glob("*.parquet"):
        part_file.write_bytes(b"cut off")
    assert store.load("test").count() == 4
    assert_same_rows(load(), split_df.toArrow())
    (tmp_path / "sets" / "_SUCCESS").unlink()
    load()
    assert len(build_calls) == 3


def test_model_store_loads_named_or_latest_model_and_reports_errors(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    raw_df = frame(spark, x=[1.0, None, 5.0])
    with pytest.raises(StoreError, match="holds no model"):
        store.load()
    model = chain(fit_feature_vector(raw_df, ["x"]), LinearModel([0.3], -1.0))
    store.save("zebra", model)
    latest = store.save("aardvark", LinearModel([1.0], 0.0))
    (tmp_path / "unfinished" / "20990101" / "model").mkdir(parents=True)

    assert store.latest().name == "aardvark"
    assert (
        store.load("zebra").transform(raw_df).collect()
        == model.transform(raw_df).collect()
    )
    (Path(latest.folder) / "model").rename(tmp_path / "moved")
    with pytest.raises(StoreError, match="'aardvark'.* is unreadable"):
        store.load()


@pytest.mark.parametrize("pattern", ["", "/*/export.*"], ids=["folder", "pattern"])
def test_same_named_files_with_different_column_orders_are_parsed_separately(
    spark, tmp_path, pattern
):
    base_pdf = pd.DataFrame({"calls": [10.0, 20.0], "churn": [0, 1]})
    data_by_month = {
        "month=1": base_pdf,
        "month 2+%é": base_pdf.assign(calls=[30.0, 40.0], churn=1).iloc[:, ::-1],
    }
    for month, df in data_by_month.items():
        for file_format in ("arff", "csv", "parquet"):
            (tmp_path / "in box" / file_format / month).mkdir(parents=True)
        (tmp_path / "in box" / "arff" / month / "export.arff").write_text(to_arff(df))
        df.to_csv(tmp_path / "in box" / "csv" / month / "export.csv", index=False)
        df.to_parquet(tmp_path / "in box" / "parquet" / month / "export.parquet")
    sources = {
        file_format: f"{tmp_path}/in box/{file_format}{pattern}"
        for file_format in ("arff", "csv", "parquet")
    }

    ingested_dfs = [
        ingest_arff(spark, sources["arff"], f"{tmp_path}/a"),
        ingest_csv(spark, sources["csv"], f"{tmp_path}/c"),
    ]
    for df in [*ingested_dfs, load_customers(spark, sources["arff"])]:
        rows = df.selectExpr("calls", "int(churn)").collect()
        assert sorted(rows) == [(10, 0), (20, 1), (30, 1), (40, 1)]
    cells_df = ingest_arff_leniently(spark, sources["arff"], f"{tmp_path}/l").where(
        "column_name = 'churn'"
    )
    assert sorted(cells_df.select("line_no", "number_value").collect()) == [
        (5, 0),
        (5, 1),
        (6, 1),
        (6, 1),
    ]
    for file_format, source in sources.items():
        rates = dict(
            folder_churn_rates(spark, source)
            .select("file_name", "churn_rate")
            .collect()
        )
        assert rates == {
            f"{month}/export.{file_format}": df.churn.mean()
            for month, df in data_by_month.items()
        }


def test_multiline_mode_is_used_only_for_csv_files_with_embedded_newlines(
    spark, tmp_path
):
    (tmp_path / "plain 1.csv").write_text("row_id,note,amount,churn\n1,7,2,0\n")
    (tmp_path / "quoted 2.csv").write_text(
        'row_id,note,amount,churn\n2,"two\nlines",2.5,1\n'
    )
    df = load_customers(spark, str(tmp_path))
    assert sorted(df.collect()) == [(1, "7", 2.0, 0), (2, "two\nlines", 2.5, 1)]
    assert get_physical_plan(df).count(") Scan csv") == 2
