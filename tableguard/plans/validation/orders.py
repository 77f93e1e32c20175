"""Example of each rule type on a customers and orders schema. Use it as a template."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tableguard.operators.constraints import (
    CountLimit,
    CustomRule,
    ForeignKey,
    PrimaryKey,
    Rule,
    Tables,
    validate,
)
from tableguard.operators.joins import lookup_join
from tableguard.sources.store import TableStore

REPORT_KEYS = {
    "lineitem": "l_orderkey",
    "orders": "o_orderkey",
    "customer": "c_custkey",
}


def _find_shipped_before_ordered(tables: Tables) -> DataFrame:
    joined = lookup_join(
        tables["lineitem"], tables["orders"], {"l_orderkey": "o_orderkey"}, "inner"
    )
    return joined.where("l_shipdate < o_orderdate")


ORDER_RULES = (
    PrimaryKey("pk_lineitem", "lineitem", ("l_orderkey", "l_linenumber")),
    ForeignKey("fk_lineitem_order", "lineitem", "l_orderkey", "orders", "o_orderkey"),
    ForeignKey("fk_orders_customer", "orders", "o_custkey", "customer", "c_custkey"),
    CountLimit("line_quota", "lineitem", "l_orderkey", 7),
    CustomRule("shipped_before_ordered", "lineitem", _find_shipped_before_ordered),
)


def validate_custom_rules(
    spark: SparkSession,
    source: str,
    rules: Sequence[Rule] = ORDER_RULES,
    keys: Mapping[str, str] = REPORT_KEYS,
    key_name: str = "order_key",
) -> DataFrame:
    """Count the rows that violate each rule, grouped by a report key such as the order key.

    The rules may apply to any tables in ``source``. ``keys`` maps each table to its report key
    column, and ``key_name`` is the name of that column in the result.
    """
    if missing_tables := sorted({rule.table for rule in rules} - keys.keys()):
        raise ValueError(
            f"keys must name a column to report by for {', '.join(missing_tables)}"
        )
    violations = validate(
        TableStore(spark, source), rules, {name: [key] for name, key in keys.items()}
    )
    key = coalesce(*dict.fromkeys(keys[rule.table] for rule in rules))
    return violations.groupBy("rule_name", key.alias(key_name)).agg(
        F.sum("row_count").alias("row_count")
    )
