"""Reconciliation of sites and countries between the sales system and the CRM."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import folded
from starloom.operators.joins import join_with_suffixes
from starloom.operators.reconcile import Reconciliation
from starloom.operators.similarity import edit_distance_join
from starloom.operators.stacking import union_with_label
from starloom.plans.model import SYSTEMS, reconcile_countries, reconcile_sites
from starloom.scratch import materialize
from starloom.sources.extracts import Extracts
from starloom.warehouse.store import Warehouse, conflicts_table_name


def reconciled_retailer_site(
    spark: SparkSession, folder: str, target: str | None = None, *, strict: bool = False
) -> DataFrame:
    """Merge sales and CRM sites. Conflicts are written to a conflicts table, or fail the job if ``strict``."""
    return _merge_and_store(
        _get_site_reconciliation(spark, folder),
        Warehouse(spark, target),
        "retailer_site",
        strict,
    )


def reconciled_country(
    spark: SparkSession, folder: str, target: str | None = None, *, strict: bool = False
) -> DataFrame:
    """Merge sales and CRM countries. Conflicts are written to a conflicts table, or fail the job if ``strict``."""
    return _merge_and_store(
        reconcile_countries(Extracts(spark, folder)),
        Warehouse(spark, target),
        "country",
        strict,
    )


def reconcile_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """List every site or country field that conflicts between the two systems, with both values."""
    entities = {
        "retailer_site": _get_site_reconciliation(spark, folder),
        "country": reconcile_countries(Extracts(spark, folder)),
    }
    conflicts = {
        name: recon.conflicts().withColumnRenamed(recon.key, "code")
        for name, recon in entities.items()
    }
    return union_with_label(conflicts, "entity")


def site_merge_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Measure, per site column, how often values match, conflict or are present in only one system."""
    return _get_site_reconciliation(spark, folder).coverage()


def match_one_sided_sites(
    spark: SparkSession, folder: str, max_edits: int = 2
) -> DataFrame:
    """Fuzzy-match sites found in only one system by address edit distance, blocking on retailer.

    A matched pair is probably one site under two codes, which merging on site code would not deduplicate.
    """
    sites = (
        _get_site_reconciliation(spark, folder)
        .flagged()
        .filter(F.col("status").endswith("_only"))
    )
    addresses = sites.select(
        "status", "retailer_site_code", "retailer_code", folded("address1")
    )
    unmatched_sites = materialize(addresses.toDF("status", "id", "block", "text"))
    sales, crm = (
        unmatched_sites.filter(F.col("status") == f"{system}_only")
        for system in SYSTEMS
    )
    pairs = edit_distance_join(sales, crm, max_edits)
    return pairs.toDF("sales_site_code", "crm_site_code", "retailer_code", "distance")


def sites_with_region_branches(spark: SparkSession, folder: str) -> DataFrame:
    """Join the sales system's sites to branches on country and region. Null regions match each other."""
    extracts = Extracts(spark, folder)
    join_keys = ["country_code", "region"]
    address_columns = ["address1", "city", "postal_zone"]
    sites = extracts.table("retailer_site").filter(F.col("source_system") == "sales")
    pairs = join_with_suffixes(sites, extracts.lookup("sales_branch"), join_keys)
    suffixed_columns = (
        f"{name}{suffix}" for suffix in ("_x", "_y") for name in address_columns
    )
    return pairs.select(
        "retailer_site_code", "sales_branch_code", *join_keys, *suffixed_columns
    )


def _get_site_reconciliation(spark: SparkSession, folder: str) -> Reconciliation:
    return reconcile_sites(Extracts(spark, folder).table("retailer_site"))


def _merge_and_store(
    recon: Reconciliation, warehouse: Warehouse, name: str, strict: bool
) -> DataFrame:
    merged = recon.merged(strict=strict)
    warehouse.publish(conflicts_table_name(name), recon.conflicts())
    return merged
