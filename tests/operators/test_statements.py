import pytest
from pyspark.sql.functions import col

from tableguard.operators import constraints, statements
from tests.support.compare import to_sorted_tuples


@pytest.fixture
def stock(spark):
    return spark.createDataFrame(
        [(1, 5, 9), (2, None, 3)], "item int, low int, high int"
    )


def test_inserts_rows_by_position_or_column_list(spark, stock):
    empty_df = statements.empty_like(stock)
    assert (empty_df.schema, empty_df.count()) == (stock.schema, 0)
    by_position_df = statements.insert_rows(
        empty_df, spark.createDataFrame([("3", 1, 2)])
    )
    by_column_list_df = statements.insert_rows(
        empty_df, spark.createDataFrame([(7, 4)]), ["high", "item"]
    )
    assert to_sorted_tuples(by_position_df) + to_sorted_tuples(by_column_list_df) == [
        (3, 1, 2),
        (4, None, 7),
    ]


def test_rejects_unknown_and_duplicate_columns(stock):
    with pytest.raises(ValueError, match="colour"):
        statements.insert_rows(stock, stock.select("item"), ["colour"])
    with pytest.raises(ValueError, match="already"):
        statements.add_column(stock, "low", "int")


def test_update_uses_old_values_and_null_conditions_do_not_match(stock):
    assignments = {"low": col("high"), "high": col("low")}
    updated_df = statements.update_where(stock, col("low") < 6, assignments)
    assert to_sorted_tuples(updated_df) == [(1, 9, 5, True), (2, None, 3, False)]
    assert to_sorted_tuples(statements.delete_where(stock, col("low") < 6)) == [
        (2, None, 3)
    ]


def test_change_set_applies_statements_sequentially(spark, stock):
    script = [
        statements.Insert(spark.createDataFrame([(3, 0, 0)])),
        statements.Update(col("low") < 1, {"high": col("high") + 3}),
        statements.Delete(col("high") == 3),
    ]
    changes_df = statements.build_change_set(stock, script)
    assert to_sorted_tuples(changes_df.drop("set_columns")) == [
        (1, "insert", None, (3, 0, 0)),
        (2, "update", (3, 0, 0), (3, 0, 3)),
        (3, "delete", (2, None, 3), None),
        (3, "delete", (3, 0, 3), None),
    ]


def test_change_set_tracks_key_updated_from_lookup(spark, stock):
    key = stock.columns[0]
    targets_df = spark.sql(f"VALUES (1L, 2L), (2L, 1L) AS targets({key}, target)")
    script = [
        statements.Update("true", {key: "target"}, targets_df),
        statements.Delete(f"{key} = 1"),
    ]
    assert to_sorted_tuples(
        statements.build_change_set(stock, script), "stmt_no", "old_row", "new_row"
    ) == [
        (1, (1, 5, 9), (2, 5, 9)),
        (1, (2, None, 3), (1, None, 3)),
        (2, (1, None, 3), None),
    ]


def test_validation_report_supports_custom_id_columns(spark):
    seats_df = spark.createDataFrame(
        [(1, "a"), (2, "a"), (3, None), (4, "b")], "id int, code string"
    )
    rules = [
        constraints.PrimaryKey("pk", "seat", ("code",)),
        constraints.CountLimit("quota", "seat", "code", 1),
    ]
    report_df = constraints.validate({"seat": seats_df}, rules, {"seat": ["id"]})
    assert to_sorted_tuples(report_df, "rule_name", "id", "reason") == [
        ("pk", 1, "DUPLICATE_KEY"),
        ("pk", 2, "DUPLICATE_KEY"),
        ("pk", 3, "NULL_KEY"),
        ("quota", 1, "OVER_QUOTA"),
        ("quota", 2, "OVER_QUOTA"),
    ]
    with pytest.raises(constraints.RuleViolationError, match=r"quota \(2 rows\)"):
        constraints.require_valid({"seat": seats_df}, rules)
