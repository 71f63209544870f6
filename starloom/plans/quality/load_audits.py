"""Audits of data that the load rejects or drops. They use the load's own table specs, so they can't drift from it."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.numbers import total
from starloom.operators.joins import balanced_join, count_flatten_losses
from starloom.operators.missing import nullify_nans
from starloom.operators.rules import REJECT_REASON, explode_violations, violations
from starloom.operators.stacking import union_all, stack_aggregates, union_with_label
from starloom.plans.model import FACTS, ORDER_DETAILS, PRODUCT, TABLES, SalesSources
from starloom.plans.sales import total_money
from starloom.sources.extracts import EXTRACTED_AT, SCHEMAS, Extracts, get_business_key
from starloom.warehouse.conform import conform, lookup_steps
from starloom.warehouse.dictionary import ColumnDictionary
from starloom.warehouse.spec import Link, TableSpec

# Warehouse tables that are loaded directly from their own extract table.
_EXTRACT_BACKED_SPECS = [spec for spec in TABLES.values() if spec.source in SCHEMAS]

# Maps each column that Orders drops to the source table it should be derivable from.
_DERIVED_FROM = {
    "retailer_site_code": "retailer_contact",
    "sales_branch_code": "sales_staff",
}


def constraint_violations(
    spark: SparkSession, folder: str, dictionary_file: str | None = None
) -> DataFrame:
    """Count the values that violate the warehouse's type constraints, per source table, key and column."""
    extracts = Extracts(spark, folder)
    dictionary = ColumnDictionary.from_file(dictionary_file)

    def find_table_violations(name: str) -> DataFrame:
        df = nullify_nans(extracts.table(name))
        rules = dictionary.rules_for(df, dictionary.names)
        return violations(
            df, rules, F.col(get_business_key(name)).alias("business_key")
        )

    violations_df = union_with_label(
        {
            spec.source: find_table_violations(spec.source)
            for spec in _EXTRACT_BACKED_SPECS
        }
    )
    return violations_df.groupBy(*violations_df.columns).agg(
        F.count("*").alias("bad_rows")
    )


def dictionary_coverage(
    spark: SparkSession, folder: str, dictionary_file: str | None = None
) -> DataFrame:
    """Report whether each source column is kept, excluded or unmapped, and how many non-null values are dropped."""
    extracts = Extracts(spark, folder)
    dictionary = ColumnDictionary.from_file(dictionary_file)

    def build_coverage_exprs(spec: TableSpec, column: str) -> list[Column]:
        warehouse_name = dictionary.names.get(column)
        status = (
            "unmapped"
            if warehouse_name is None
            else "excluded" if warehouse_name in spec.excluded else "kept"
        )
        return [
            F.lit(column).alias("column_name"),
            F.lit(warehouse_name).cast("string").alias("warehouse_name"),
            F.lit(status).alias("fate"),
            (F.lit(0) if status == "kept" else F.count(column))
            .cast("bigint")
            .alias("dropped_values"),
        ]

    def get_table_coverage(spec: TableSpec) -> DataFrame:
        df = extracts.table(spec.source)
        return stack_aggregates(
            df, (build_coverage_exprs(spec, column) for column in df.columns)
        )

    return union_with_label(
        {spec.source: get_table_coverage(spec) for spec in _EXTRACT_BACKED_SPECS}
    )


def join_loss_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows dropped by each of the load's inner lookup joins because of a null or unmatched join key."""
    sources = SalesSources(Extracts(spark, folder))
    return union_with_label(
        {
            spec.name: count_flatten_losses(
                sources(spec.source), lookup_steps(spec, sources)
            )
            for spec in TABLES.values()
            if spec.lookups
        }
    )


def rejection_reasons(
    spark: SparkSession, folder: str, dictionary_file: str | None = None
) -> DataFrame:
    """Count the rows that a load would reject, per warehouse table, column and violation, without loading.

    Unlike source validation, this covers columns joined from lookups: a single branch address that is too long
    causes all of that branch's sellers to be rejected. A row is counted once for every rule it violates.
    """
    sources = SalesSources(Extracts(spark, folder))
    dictionary = ColumnDictionary.from_file(dictionary_file)
    violations_df = union_with_label(
        {
            name: explode_violations(conform(spec, sources, dictionary).rows)
            for name, spec in TABLES.items()
        }
    )
    return violations_df.groupBy(*violations_df.columns).agg(
        F.count("*").alias("row_count")
    )


def unresolved_link_causes(
    spark: SparkSession, folder: str, dictionary_file: str | None = None
) -> DataFrame:
    """Report why a load would leave links unresolved, with key and fact row counts per cause.

    A key was ``never_delivered``, ``dropped_by_lookup`` in all its versions, or else ``rejected`` by a rule.
    Only the first cause can be resolved by late-arriving data; the others require fixing the master data.
    """
    sources = SalesSources(Extracts(spark, folder))
    dictionary = ColumnDictionary.from_file(dictionary_file)

    @cache
    def get_max_step_by_key(dimension: str) -> DataFrame:
        """Return the last load step passed by any version of each source key: none (0), lookups (1) or rules (2)."""
        spec = TABLES[dimension]
        source_keys = sources(spec.source).selectExpr(
            f"{get_business_key(spec.source)} AS key", "0 AS step"
        )
        conformed = conform(spec, sources, dictionary).rows
        key_steps = conformed.selectExpr(
            f"{spec.business_key} AS key", f"if({REJECT_REASON} IS NULL, 2, 1) AS step"
        )
        return (
            source_keys.unionByName(key_steps)
            .groupBy("key")
            .agg(F.max("step").alias("step"))
        )

    def get_referenced_keys(spec: TableSpec, link: Link) -> DataFrame:
        key_counts = (
            conform(spec, sources, dictionary)
            .accepted()
            .groupBy(F.col(link.column).alias("key"))
            .count()
        )
        labels = {"table_name": F.lit(spec.name), "link_name": F.lit(link.name)}
        return (
            key_counts.dropna()
            .join(get_max_step_by_key(link.table), "key", "left")
            .withColumns(labels)
        )

    step = F.col("step")
    cause = (
        F.when(step.isNull(), "never_delivered")
        .when(step == 0, "dropped_by_lookup")
        .when(step == 1, "rejected")
    )
    return (
        union_all(
            get_referenced_keys(spec, link) for spec in FACTS for link in spec.links
        )
        .filter(cause.isNotNull())
        .groupBy("table_name", "link_name", cause.alias("cause"))
        .agg(F.count("*").alias("key_count"), F.sum("count").alias("row_count"))
    )


def load_control_totals(
    spark: SparkSession, folder: str, dictionary_file: str | None = None
) -> DataFrame:
    """Compute control totals (rows, units and revenue) over all source order lines, by extract month and outcome."""
    sources = SalesSources(Extracts(spark, folder))
    dictionary = ColumnDictionary.from_file(dictionary_file)
    products = (
        conform(PRODUCT, sources, dictionary).accepted().select("PRODUCT_id").distinct()
    )
    lines = conform(ORDER_DETAILS, sources, dictionary).rows
    outcome = (
        F.when(F.col(REJECT_REASON).isNotNull(), "rejected")
        .when(F.col("PRODUCT_id").isNull(), "no_product")
        .when(F.col("is_loaded"), "linked")
        .otherwise("unresolved")
    )
    return (
        balanced_join(
            lines, products.withColumn("is_loaded", F.lit(True)), "PRODUCT_id", "left"
        )
        .groupBy(
            F.trunc(EXTRACTED_AT, "month").alias("extract_month"),
            outcome.alias("outcome"),
        )
        .agg(
            F.count("*").alias("row_count"),
            total("QUANTITY_number").alias("units"),
            total_money(
                F.col("QUANTITY_number") * F.col("UNIT_SALE_PRICE_money")
            ).alias("revenue"),
        )
    )


def derived_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """List orders whose site can't be derived from their contact, or whose branch can't be derived from their seller.

    Orders drops both columns on the assumption that they are derivable, so each row is data the warehouse loses.
    """
    extracts = Extracts(spark, folder)
    orders = extracts.current("order_header")
    comparisons = []
    for column, table in _DERIVED_FROM.items():
        lookup_df = extracts.current(table).select(
            get_business_key(table), F.col(column).alias(f"derived_{column}")
        )
        orders = balanced_join(orders, lookup_df, get_business_key(table), "left")
        comparisons.append(
            F.struct(
                F.lit(column).alias("column_name"),
                F.col(column).alias("order_value"),
                F.col(f"derived_{column}").alias("derived_value"),
            )
        )
    order_value = F.col("order_value")
    derived_value = F.col("derived_value")
    return (
        orders.select("order_number", F.inline(F.array(*comparisons)))
        .filter(order_value.isNotNull() & ~order_value.eqNullSafe(derived_value))
        .withColumn(
            "problem",
            F.when(derived_value.isNull(), "underivable").otherwise("differs"),
        )
    )
