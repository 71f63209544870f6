"""Read the raw extracts that feed every job: one Parquet table per entry in ``SCHEMAS``."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import cached_property, partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import files
from starloom.functions.dates import timestamp_ntz_literal
from starloom.operators.columns import require_columns
from starloom.operators.spread import plan_partitions
from starloom.operators.stacking import union_with_label
from starloom.operators.versions import get_latest_from_parts, get_latest_version
from starloom.parallel import run_together

# Timestamp of the nightly extract that delivered a row. Tables with this column are versioned, keyed on their
# first column.
EXTRACTED_AT = "extracted_at"

SCHEMAS = {
    "order_details": """
        order_detail_code bigint, order_number bigint, product_number bigint, quantity int,
        unit_cost decimal(18,2), unit_price decimal(18,2), unit_sale_price decimal(18,2),
        extracted_at timestamp_ntz""",
    "order_header": """
        order_number bigint, retailer_name string, retailer_site_code bigint, retailer_contact_code bigint,
        sales_staff_code bigint, sales_branch_code bigint, order_date string, order_method_code bigint,
        extracted_at timestamp_ntz""",
    "returned_item": """
        return_code bigint, return_date string, order_detail_code bigint, return_reason_code bigint,
        return_quantity int, extracted_at timestamp_ntz""",
    "sales_target": """
        id bigint, sales_staff_code bigint, sales_year int, sales_period int, retailer_name string,
        product_number bigint, target_amount decimal(18,2), retailer_code bigint""",
    "product": """
        product_number bigint, introduction_date string, product_type_code bigint, production_cost double,
        margin double, product_image string, language string, product_name string, description string,
        extracted_at timestamp_ntz""",
    "sales_staff": """
        sales_staff_code bigint, first_name string, last_name string, position_en string, work_phone string,
        extension string, fax string, email string, date_hired string, manager_code bigint,
        sales_branch_code bigint, extracted_at timestamp_ntz""",
    "retailer": """
        retailer_code bigint, retailer_codemr bigint, company_name string, retailer_type_code bigint,
        trial219 string, extracted_at timestamp_ntz""",
    "retailer_contact": """
        retailer_contact_code bigint, retailer_site_code bigint, first_name string, last_name string,
        job_position_en string, extension string, fax string, e_mail string, gender string,
        extracted_at timestamp_ntz""",
    "retailer_site": """
        retailer_site_code bigint, source_system string, retailer_code bigint, address1 string,
        address2 string, city string, region string, postal_zone string, country_code bigint,
        active_indicator int""",
    "staff_records": """
        sales_staff_code bigint, source_table string, year int, course_code bigint,
        satisfaction_type_code bigint""",
    "csv_lines": "file_name string, line_no bigint, line_text string",
    "lookup_rows": """
        source_table string, code bigint, order_method_en string, product_line_en string,
        product_line_code bigint, product_type_en string, return_description_en string,
        course_description string, satisfaction_type_description string, country string, country_en string,
        language string, currency_name string, flag_image string, sales_territory_code bigint,
        territory_name_en string, retailer_type_en string, segment_name string, retailer_name string,
        address1 string, address2 string, city string, region string, postal_zone string,
        country_code bigint, phone string, fax string, segment_code bigint, trial222 string""",
}

VERSIONED_TABLES = tuple(
    name for name, schema in SCHEMAS.items() if EXTRACTED_AT in schema
)

_ADDRESS = ("address1", "address2", "city", "region", "postal_zone", "country_code")

# The lookup tables stored in ``lookup_rows``. Each entry lists the alias for ``code``, then the attribute columns.
LOOKUP_COLUMNS = {
    "order_method": ("order_method_code", "order_method_en"),
    "product_line": ("product_line_code", "product_line_en"),
    "product_type": ("product_type_code", "product_line_code", "product_type_en"),
    "return_reason": ("return_reason_code", "return_description_en"),
    "course": ("course_code", "course_description"),
    "satisfaction_type": ("satisfaction_type_code", "satisfaction_type_description"),
    "sales_country": ("country_code", "country", "language", "currency_name"),
    "crm_country": ("country_code", "country_en", "flag_image", "sales_territory_code"),
    "sales_territory": ("sales_territory_code", "territory_name_en", "trial222"),
    "sales_branch": ("sales_branch_code", *_ADDRESS),
    "retailer_type": ("retailer_type_code", "retailer_type_en", "trial222"),
    "retailer_segment": ("segment_code", "language", "segment_name", "trial222"),
    "retailer_headquarters": (
        "retailer_codemr",
        "retailer_name",
        *_ADDRESS,
        "phone",
        "fax",
        "segment_code",
        "trial222",
    ),
}

# The columns of the two record types stored in ``staff_records``.
STAFF_RECORD_COLUMNS = {
    "training": ("year", "sales_staff_code", "course_code"),
    "satisfaction": ("year", "sales_staff_code", "satisfaction_type_code"),
}


def get_business_key(table: str) -> str:
    """Return the business key of an extract table, which is its first column."""
    return SCHEMAS[table].split()[0]


@dataclass(frozen=True)
class Extracts:
    """Reader for the extract tables in ``folder``. Versioned tables can be filtered by extraction time."""

    spark: SparkSession
    folder: str
    since: datetime | None = None
    before: datetime | None = None
    _parts: Mapping[str, Sequence[DataFrame]] = field(
        default_factory=dict, repr=False, compare=False
    )

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema, including all versions and duplicates."""
        df = self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        return self._in_period(df) if name in VERSIONED_TABLES else df

    def current(self, name: str) -> DataFrame:
        """Return the most recently extracted row for each business key."""
        if name in self._parts:
            return get_latest_from_parts(
                [self._in_period(part) for part in self._parts[name]],
                get_business_key(name),
                EXTRACTED_AT,
            )
        return get_latest_version(
            self.table(name), get_business_key(name), EXTRACTED_AT
        )

    @contextmanager
    def snapshots(self, cutoffs: Sequence[datetime | None]) -> Iterator[list[Extracts]]:
        """Yield a snapshot of the extracts before each cutoff. Their ``current`` calls share one shuffle per large table.

        Partitions that don't fit in memory are recomputed from the shuffle files, avoiding a second copy on disk.
        """
        parts = {}
        try:
            for name in VERSIONED_TABLES:
                df = replace(self, before=None).table(name)
                if (
                    partition_plan := plan_partitions(df, get_business_key(name))
                ).tasks:
                    parts[name] = partition_plan.parts(df)
                    parts[name][0].persist(StorageLevel.MEMORY_ONLY)
            yield [replace(self, before=cutoff, _parts=parts) for cutoff in cutoffs]
        finally:
            for cached_df, *_ in parts.values():
                cached_df.unpersist()

    def lookup(self, name: str) -> DataFrame:
        """Return one lookup table with its own column names."""
        code_column, *columns = LOOKUP_COLUMNS[name]
        return self._lookup_rows.filter(f"source_table = '{name}'").selectExpr(
            f"code AS {code_column}", *columns
        )

    def latest_by_year(self, *tables: str) -> dict[int, dict[str, str]]:
        """Return each table's latest extraction timestamp for every calendar year with extracts, oldest year first."""
        timestamps_df = union_with_label(
            {name: self.table(name).select(EXTRACTED_AT) for name in tables}
        )
        # Collect timestamps as strings to avoid Python's time zone conversion.
        latest_df = timestamps_df.groupBy(F.year(EXTRACTED_AT), "table_name").agg(
            F.max(EXTRACTED_AT).cast("string")
        )
        by_year = defaultdict(dict)
        for year, name, timestamp in sorted(latest_df.collect()):
            by_year[year][name] = timestamp
        return by_year

    def of_year(self, year: int) -> Extracts:
        """Return the extracts for one calendar year."""
        return replace(
            self, since=datetime(year, 1, 1), before=datetime(year + 1, 1, 1)
        )

    def path(self, name: str) -> str:
        """Return a table's path, which may be a single file or a directory."""
        return f"{self.folder}/{name}.parquet"

    def fingerprint(self) -> str:
        """Return a fingerprint that is specific to this folder and changes when any table is rewritten."""
        return files.fingerprint(self.spark, map(self.path, SCHEMAS))

    def require_declared_columns(self) -> None:
        """Raise if a stored table lacks a declared column, which would otherwise be read as all null."""

        def validate_columns(name: str) -> None:
            require_columns(
                self.spark.read.parquet(self.path(name)), self.table(name).columns, name
            )

        run_together(self.spark, (partial(validate_columns, name) for name in SCHEMAS))

    def _in_period(self, df: DataFrame) -> DataFrame:
        if self.since:
            df = df.filter(F.col(EXTRACTED_AT) >= timestamp_ntz_literal(self.since))
        if self.before:
            df = df.filter(F.col(EXTRACTED_AT) < timestamp_ntz_literal(self.before))
        return df

    @cached_property
    def _lookup_rows(self) -> DataFrame:
        return self.table("lookup_rows")
