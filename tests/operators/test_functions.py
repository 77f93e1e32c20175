from decimal import Decimal

from pyspark.sql.functions import col, lit

from tableguard import functions
from tests.support.compare import to_sorted_tuples


def test_too_wide_handles_boundary_values(spark):
    numbers_df = spark.createDataFrame(
        [(n,) for n in (None, -(2**31), -100, -99, 99, 100)], "n int"
    )
    flags_df = numbers_df.select("n", functions.too_wide("n", 2).alias("wide"))
    assert [wide for _, wide in to_sorted_tuples(flags_df)] == [
        None,
        True,
        True,
        False,
        False,
        True,
    ]


def test_too_long_counts_code_points_without_trimming(spark):
    expected = {"😀😀": False, "ée": True, "a  ": True, "": False}
    df = spark.createDataFrame([(name,) for name in expected], "name string")
    assert dict(df.select("name", functions.too_long("name", 2)).collect()) == expected


def test_floor_div_is_exact_and_rounds_toward_negative_infinity(spark):
    numbers = [-7, -6, 0, 7, 2**62 + 1]
    df = spark.createDataFrame([(n,) for n in numbers], "n bigint")
    quotients_df = df.select("n", functions.floor_div(col("n"), lit(3)))
    assert dict(quotients_df.collect()) == {n: n // 3 for n in numbers}


def test_null_conditions_and_message_parts_are_skipped(spark):
    null_condition = lit(None).cast("boolean")
    result_df = spark.range(1).select(
        functions.first_match(
            (null_condition, "skipped"), (lit(True), "taken"), default="unused"
        ),
        functions.is_true(null_condition),
        functions.concat_message("a", lit(None), lit(Decimal("1.50"))),
    )
    assert tuple(result_df.first()) == ("taken", False, "a1.50")


def test_quoting_escapes_special_characters(spark):
    special_name = "it's a `back\\slash`"
    df = spark.range(1).toDF(special_name)
    quoted_df = df.selectExpr(
        functions.identifier(special_name), functions.literals([special_name])
    )
    assert tuple(quoted_df.first()) == (0, special_name)
