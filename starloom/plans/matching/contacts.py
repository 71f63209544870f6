"""Duplicate detection and record linkage for retailer contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import MISSING_MARKERS, digits_only, folded, name_skeleton
from starloom.operators import linkage
from starloom.operators.components import group_by_shared_identifiers
from starloom.operators.joins import balanced_join
from starloom.operators.missing import nullify_missing_markers
from starloom.plans.model import reconcile_sites
from starloom.scratch import materialize
from starloom.sources.extracts import EXTRACTED_AT, Extracts
from starloom.warehouse.store import Warehouse

PERSONS = "marts/Persons"
PERSON_OF_CONTACT = "marts/Person_Of_Contact"

_CONTACT_KEY = "retailer_contact_code"
_IDENTITY_COLUMNS = ("first_name", "last_name", "e_mail")

_FIELDS = (
    linkage.ComparisonField(("first_skeleton", "first_name")),
    linkage.ComparisonField(("last_skeleton", "last_name")),
    linkage.ComparisonField(("e_mail",)),
    linkage.ComparisonField(("extension",)),
    linkage.ComparisonField(("fax",), of_place=True),
    linkage.ComparisonField(("address",), of_place=True),
)


def contact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group contacts into connected components by shared email address, or by shared fax number and last name."""
    contacts = Extracts(spark, folder).current("retailer_contact")
    email_key = F.when(
        F.col("e_mail").contains("@"), F.concat(F.lit("mail "), folded("e_mail"))
    )
    fax_name_key = F.concat(
        F.lit("fax "), digits_only("fax"), F.lit(" "), folded("last_name")
    )
    identifiers = contacts.select(
        _CONTACT_KEY, F.explode(F.array(email_key, fax_name_key)).alias("identifier")
    )

    members = group_by_shared_identifiers(
        contacts.select(_CONTACT_KEY), _CONTACT_KEY, identifiers
    )
    group_sizes = members.groupBy("group_code").agg(F.count("*").alias("group_size"))
    return balanced_join(members, group_sizes, "group_code")


def probabilistic_contact_linkage(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    min_probability: float = 0.9,
) -> DataFrame:
    """Match contacts by probabilistic record linkage and merge them into one golden record per person.

    Each golden record holds the group's lowest contact code, its record count, and the most recently extracted
    non-missing value of each column. The contact-to-person mapping table is stored alongside the result.
    """
    extracts = Extracts(spark, folder)
    contacts = materialize(
        nullify_missing_markers(extracts.current("retailer_contact"))
    )
    records = materialize(_with_comparison_keys(contacts, extracts))
    entity_count = records.select(*_IDENTITY_COLUMNS).distinct().count()
    records = materialize(
        linkage.with_value_frequencies(
            records, _CONTACT_KEY, _FIELDS, _IDENTITY_COLUMNS
        )
    )
    identifiers = linkage.build_match_identifiers(
        records, _CONTACT_KEY, _FIELDS, entity_count, min_probability
    )
    members = group_by_shared_identifiers(contacts, _CONTACT_KEY, identifiers)
    members = members.withColumnRenamed("group_code", "person_code")

    recency = F.struct(EXTRACTED_AT, _CONTACT_KEY)
    latest_values = (
        F.max_by(name, F.when(F.col(name).isNotNull(), recency)).alias(name)
        for name in contacts.drop(_CONTACT_KEY, EXTRACTED_AT).columns
    )
    with Warehouse(spark, target).draft() as txn:
        txn.replace(PERSON_OF_CONTACT, members.select(_CONTACT_KEY, "person_code"))
        txn.replace(
            PERSONS,
            members.groupBy("person_code").agg(
                F.count("*").alias("record_count"), *latest_values
            ),
        )
    return txn.read(PERSONS)


def _with_comparison_keys(contacts: DataFrame, extracts: Extracts) -> DataFrame:
    # When a site's street is unknown, the address falls back to the site code.
    street = F.concat(
        folded("address1"), F.lit(", "), F.coalesce(folded("city"), F.lit(""))
    )
    sites = reconcile_sites(extracts.table("retailer_site")).flagged()
    streets = sites.select("retailer_site_code", street.alias("street"))
    keys = balanced_join(contacts, streets, "retailer_site_code", "left").select(
        _CONTACT_KEY,
        folded("first_name").alias("first_name"),
        folded("last_name").alias("last_name"),
        F.when(F.col("e_mail").contains("@"), folded("e_mail")).alias("e_mail"),
        digits_only("extension").alias("extension"),
        digits_only("fax").alias("fax"),
        F.coalesce("street", F.col("retailer_site_code").cast("string")).alias(
            "address"
        ),
    )
    cleaned_keys = nullify_missing_markers(
        keys, [marker.lower() for marker in MISSING_MARKERS]
    )
    return cleaned_keys.withColumns(
        {
            f"{part}_skeleton": name_skeleton(f"{part}_name")
            for part in ("first", "last")
        }
    )
