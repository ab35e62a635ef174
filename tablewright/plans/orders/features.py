"""Order-level feature tables built from orders and their line items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tablewright.functions.columns import finite_or_null
from tablewright.functions.dates import days_between
from tablewright.operators.cleaning import fill_constants, fill_value
from tablewright.operators.encoding import FeatureLayout
from tablewright.operators.joins import Dimension, denormalize, join_skewed
from tablewright.operators.reshaping import count_by_member, project
from tablewright.operators.validation import CATEGORICAL_SUFFIX
from tablewright.runtime.workspace import resolve_output_dir, settle
from tablewright.sources.baskets import export_member_counts
from tablewright.sources.store import read_table, save_report, save_table

KEY_COL = "order_id"
FREIGHT_NUMERIC_COLS = ["no_of_products", "total_price", "shipping_days"]
FREIGHT_CATEGORICAL_COLS = ["ship_via", "ship_country"]
BASKET_DIMENSIONS = {
    "product": "product_id",
    "category": "category_id",
    "supplier": "supplier_id",
}


def freight_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return freight cost and features for each order with line items. Lines are aggregated before the join."""
    line_price = finite_or_null(col("unit_price") * col("quantity"))
    order_totals = (
        read_table(spark, data_dir, "freight_lines")
        .groupBy(KEY_COL)
        .agg(
            count("*").alias("no_of_products"),
            coalesce(F.sum(line_price), lit(0.0)).alias("total_price"),
        )
    )
    return (
        read_table(spark, data_dir, "freight_orders")
        .withColumn("shipping_days", days_between("order_date", "shipped_date"))
        .join(order_totals, KEY_COL)
        .select(KEY_COL, "freight", *FREIGHT_NUMERIC_COLS, *FREIGHT_CATEGORICAL_COLS)
    )


def freight_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write encoded `features` for freight cost models, plus the `layout` and `fill_values` to encode new orders."""
    output_dir = resolve_output_dir(spark, output_dir, "freight_feature_table")
    facts = settle(freight_facts(spark, data_dir))
    fill_values = {"shipping_days": fill_value(facts, "shipping_days", "mean")}
    save_report(spark, f"{output_dir}/fill_values", fill_values)
    layout = FeatureLayout.fit(facts, [], FREIGHT_CATEGORICAL_COLS).save(
        f"{output_dir}/layout"
    )
    features = layout.encode(fill_constants(facts, fill_values)).select(
        KEY_COL,
        "freight",
        *FREIGHT_NUMERIC_COLS,
        layout.dense_values().cast("array<int>").alias("indicators"),
    )
    return save_table(features, f"{output_dir}/features")


def freight_basket_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each order's line items by product, category and supplier, and export a wide CSV `training_file`."""
    output_dir = resolve_output_dir(spark, output_dir, "freight_basket_table")
    lines = read_table(spark, data_dir, "freight_lines").select(KEY_COL, "product_id")
    products = read_table(spark, data_dir, "products").select(
        *BASKET_DIMENSIONS.values()
    )
    orders = read_table(spark, data_dir, "freight_orders").withColumn(
        "req_days", days_between("order_date", "required_date")
    )
    counts = count_by_member(
        join_skewed(lines, products, "product_id"), KEY_COL, BASKET_DIMENSIONS
    )
    baskets = settle(
        counts.join(orders.select(KEY_COL, "req_days", "freight"), KEY_COL)
    )

    code_cols = ["employee_id", "ship_via"]
    facts = project(
        orders,
        [
            KEY_COL,
            "customer_code",
            *code_cols,
            "ship_city",
            "ship_country",
            "req_days",
            "freight",
        ],
        rename={name: name + CATEGORICAL_SUFFIX for name in code_cols},
    )
    export_member_counts(facts, baskets, KEY_COL, f"{output_dir}/training_file")
    return baskets


def order_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each line item to its order, customer, nation, region, part and supplier dimensions."""

    def read_columns(table_name: str, *columns: str) -> DataFrame:
        return read_table(spark, data_dir, table_name).select(*columns)

    line_cols = ["l_orderkey", "l_linenumber", "l_quantity", "l_extendedprice"]
    lines = denormalize(
        read_columns("lineitem", *line_cols, "l_partkey", "l_suppkey", "l_shipdate"),
        [
            Dimension(
                read_columns("supplier", "s_suppkey", "s_name"),
                "l_suppkey",
                "s_suppkey",
            ),
            Dimension(
                read_columns("part", "p_partkey", "p_brand", "p_type"),
                "l_partkey",
                "p_partkey",
            ),
            Dimension(
                orders_with_customers(spark, data_dir), "l_orderkey", "o_orderkey"
            ),
        ],
    )
    dimension_cols = [
        "o_orderpriority",
        "c_mktsegment",
        "n_name",
        "r_name",
        "p_brand",
        "p_type",
        "s_name",
    ]
    return lines.select(
        *line_cols,
        *dimension_cols,
        days_between("o_orderdate", "l_shipdate").alias("shipping_days"),
    )


def orders_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich orders with customer segment, nation and region, joining the outermost dimension first."""
    regions = read_table(spark, data_dir, "region").select("r_regionkey", "r_name")
    nations = read_table(spark, data_dir, "nation").select(
        "n_nationkey", "n_name", "n_regionkey"
    )
    nations = nations.join(regions, col("n_regionkey") == col("r_regionkey")).select(
        "n_nationkey", "n_name", "r_name"
    )
    customers = denormalize(
        read_table(spark, data_dir, "customer").select(
            "c_custkey", "c_nationkey", "c_mktsegment"
        ),
        [Dimension(nations, "c_nationkey", "n_nationkey")],
    )
    return denormalize(
        read_table(spark, data_dir, "orders").select(
            "o_orderkey", "o_custkey", "o_orderdate", "o_orderpriority"
        ),
        [Dimension(customers, "o_custkey", "c_custkey")],
    )
