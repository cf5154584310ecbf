import pytest
from pyspark.sql.functions import col

from tests.builders import at, day, frame, history, collect_rows, table, collect_values
from tickloom.operators import providers, quality


def test_validation_reports_all_missing_columns(spark):
    with pytest.raises(ValueError, match="open, volume"):
        quality.validate_bars(table(spark, "bars").drop("open", "volume"))


def test_only_missing_and_mistyped_columns_are_breaking_schema_changes(spark):
    df = frame(spark, a=[1], b=["x"])
    assert not quality.compare_schema(df, "a bigint").breaking
    diff = quality.compare_schema(df, "a string, c date")
    assert diff == quality.SchemaDiff(missing=["c"], mistyped=["a"], extra=["b"])


def test_rows_that_fail_to_cast_are_rejected_with_reason(spark):
    df = frame(spark, close=["1.5", "1,5", None], note="abc")
    accepted, rejected = quality.conform_to_schema(df, "close double")
    assert collect_rows(accepted) == [(1.5,), (None,)]
    assert collect_rows(rejected) == [("1,5", "b", "mistyped close")]


def test_one_invalid_row_drops_entire_symbol(spark):
    bars = history("AAA", [1, 2]) + history("BBB", [1, 0]) + history("CCC", [1, None])
    valid_df = quality.drop_invalid_symbols(
        table(spark, "bars", bars), col("close") > 0
    )
    assert collect_values(valid_df, "symbol") == ["AAA", "AAA"]


@pytest.mark.parametrize(
    ("method", "expected"),
    [("drop", [1, 4]), ("forward", [None, 1, 1, 4]), ("mean", [2.5, 1, 2.5, 4])],
)
def test_fill_missing_methods(spark, method, expected):
    bars = table(spark, "bars", history("AAA", [None, 1, None, 4]))
    assert (
        collect_values(quality.fill_missing(bars, method), "close", "time") == expected
    )


def test_iqr_filter_keeps_nulls_and_boundary_values(spark):
    bars = table(spark, "bars", history("AAA", [-2, 2, 3, 4, 7, None]))
    inliers = quality.flag_outliers(bars).filter("NOT iqr_outlier")
    assert collect_values(inliers, "close") == [2, 3, 4, 7, None]


def test_staleness_is_relative_to_as_of_date(spark):
    audit = quality.audit_store(table(spark, "bars", history("AAA", [1])), as_of=day(6))
    assert collect_rows(audit, "days_behind", "stale") == [(6, True)]


def test_standardize_trades_normalizes_columns_units_labels_and_timezone(spark):
    raw = frame(
        spark,
        symbol="AAAA",
        time=["2023-01-02 09:15:00.25"] * 4,
        matchPrice=["25500", "NaN", "100", "-"],
        volume=[1, 2, 3, 4],
        side=["B", "ATC", "?", "S"],
    )
    column_mapping = {"matchPrice": "price", "side": "match_type"}
    provider = providers.ProviderConfig(
        column_mapping, {"b": "buy"}, 1000, "Asia/Bangkok"
    )
    trades, rejected = providers.standardize_trades(raw, provider)
    assert collect_rows(trades, "volume", "price", "side") == [
        (1, 25.5, "buy"),
        (2, None, "atc"),
        (3, 0.1, "unknown"),
    ]
    assert set(collect_rows(trades, "id", "time")) == {(None, at("09:15:00.25"))}
    assert collect_rows(rejected, "price", "reason") == [("-", "mistyped price")]
