"""Test the streaming jobs with late, duplicate and out-of-order data, restarting them between batches."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starloom.plans.loads.incremental import load_batch
from starloom.plans.model import PRODUCT
from starloom.sources.extracts import Extracts
from starloom.streaming import (
    daily_orders,
    forecast_files,
    master_data,
    order_lines,
    refunds,
)
from starloom.streaming.jobs import STREAMING_JOBS, Landing
from starloom.warehouse.store import Transaction, Snapshot, rejects_of
from tests.runs import record_plans, find_unscalable_operators
from tests.support import create_df, collect_sorted, write_extracts, write_rows

JANUARY, FEBRUARY, MARCH = (datetime(2024, month, 1) for month in (1, 2, 3))


@pytest.fixture
def landing(spark, tmp_path):
    return Landing(spark, str(tmp_path / "landing"))


@pytest.fixture
def land(landing):
    file_ids = count()

    def write_batch(table, columns, *rows):
        records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        write_rows(
            Path(landing.folder, table, f"{next(file_ids)}.parquet"), table, records
        )

    return write_batch


@pytest.fixture
def catch_up(landing, warehouse, monkeypatch):
    """Yield a function that runs a job on all available data. On teardown, assert that every executed plan scales."""
    plans = []
    record_plans(monkeypatch, into=lambda: plans)
    yield lambda job: STREAMING_JOBS[job](landing, warehouse).trigger(
        availableNow=True
    ).start().awaitTermination()
    assert find_unscalable_operators(plans) == []


def test_order_lines_load_once_with_consecutive_surrogate_keys(
    spark, land, catch_up, warehouse
):
    warehouse.publish(
        "Product",
        create_df(spark, "SK_PRODUCT_id long, PRODUCT_id long", [(1, 8), (2, 8)]),
    )
    columns = "order_detail_code extracted_at product_number unit_price"
    duplicate_row = (5, FEBRUARY, 8, None)
    overflow_row = (6, JANUARY, 8, Decimal(10**15))
    late_rows = [(5, JANUARY, 9, None), (1, MARCH, None, None)]
    for batch in (
        [duplicate_row, duplicate_row, overflow_row],
        [],
        [duplicate_row, overflow_row, *late_rows, *late_rows],
    ):
        land("order_details", columns, *batch)
        catch_up("order_lines")

    stored_df = warehouse.read(order_lines.LIVE_LINES.name)
    assert collect_sorted(
        stored_df.select(
            "SK_ORDER_DETAIL_id", "ORDER_DETAIL_id", "extracted_at", "SK_PRODUCT_id"
        )
    ) == [
        (1, 5, FEBRUARY, 2),
        (2, 1, MARCH, None),
        (3, 5, JANUARY, 0),
    ]
    assert warehouse.read(rejects_of(order_lines.LIVE_LINES.name)).count() == 1


def test_late_arriving_product_resolves_foreign_keys_of_streamed_lines(
    spark, land, catch_up, warehouse, tmp_path
):
    lookups = [
        {"source_table": name, "code": 1, "product_line_code": 1}
        for name in ("product_type", "product_line")
    ]
    for number in (7, 8):
        products = [{"product_number": number, "product_type_code": 1}]
        extracts_dir = write_extracts(
            tmp_path / str(number), product=products, lookup_rows=lookups
        )
        load_batch(
            Extracts(spark, extracts_dir), warehouse, [PRODUCT], extracts_dir, MARCH
        )
        land("order_details", "order_detail_code product_number", (1, 8), (number, 8))
        catch_up("order_lines")
    stored_df = warehouse.read(order_lines.LIVE_LINES.name)
    assert collect_sorted(stored_df.select("ORDER_DETAIL_id", "SK_PRODUCT_id")) == [
        (1, 2),
        (7, 2),
        (8, 2),
    ]


@pytest.mark.parametrize(
    "job, table, columns",
    [
        ("order_lines", "order_details", "order_detail_code extracted_at"),
        ("refunds", "order_details", "order_detail_code extracted_at"),
        ("contacts", "retailer_contact", "retailer_contact_code extracted_at"),
        ("daily_orders", "order_header", "order_number extracted_at"),
        ("sites", "retailer_site", "retailer_site_code source_system"),
    ],
)
def test_small_batch_avoids_write_amplification_and_prunes_unrelated_files(
    spark, land, catch_up, warehouse, monkeypatch, job, table, columns
):
    def ingest_batch(codes, extracted_at, source_system):
        existing_files = set(Path(warehouse.root).rglob("*.parquet"))
        land(
            table,
            columns,
            *(
                (code, source_system if job == "sites" else extracted_at)
                for code in codes
            ),
        )
        catch_up(job)
        new_files = set(Path(warehouse.root).rglob("*.parquet")) - existing_files
        return {
            file.name: row_count
            for file in new_files
            if (row_count := pq.read_metadata(file).num_rows)
        }

    def read_and_track_files(*args):
        df = original_read(*args)
        scanned_files.update(Path(file).name for file in df.inputFiles())
        return df

    warehouse.publish(
        "Product", create_df(spark, "SK_PRODUCT_id long, PRODUCT_id long", [])
    )
    land("returned_item", "return_code")
    unrelated_files = ingest_batch(
        range(10**9, 10**9 + 1000), datetime(2020, 1, 1), "sales"
    )
    ingest_batch(range(1000), MARCH, "sales")
    scanned_files = set()
    original_read = Snapshot.read
    monkeypatch.setattr(Snapshot, "read", read_and_track_files)
    assert (
        sum(ingest_batch(range(0, 1000, 50), MARCH + timedelta(days=1), "crm").values())
        == 20
    )
    assert scanned_files and scanned_files.isdisjoint(unrelated_files)


def test_delivery_monitor_counts_late_and_duplicate_rows_by_extraction_week(
    land, catch_up, warehouse
):
    land("product", "product_number", (8,), (8,))
    sunday_night = datetime(2024, 1, 7, 23, 59, 59)
    for batch in (
        [(MARCH, 8, 1), (JANUARY, None, 0)],
        [(MARCH, 8, 1), (sunday_night, 9, None)],
    ):
        land("order_details", "extracted_at product_number quantity", *batch)
        catch_up("deliveries")
    weekly_counts = collect_sorted(warehouse.read(order_lines.WEEKLY_DELIVERIES))
    assert weekly_counts == [
        (date(2024, 1, 1), 2, 1, 1, 2),
        (date(2024, 2, 26), 2, 0, 0, 0),
    ]


def test_older_contact_version_does_not_overwrite_newer_version(
    land, catch_up, warehouse
):
    columns = "retailer_contact_code extracted_at fax"
    for batch in (
        [(1, MARCH, None), (2, JANUARY, "1")],
        [(1, FEBRUARY, "2"), (2, MARCH, "3"), (3, JANUARY, "4")],
    ):
        land("retailer_contact", columns, *batch, *batch)
        catch_up("contacts")
    current_df = warehouse.read(master_data.CURRENT_CONTACTS).select(columns.split())
    assert collect_sorted(current_df) == [
        (1, MARCH, None),
        (2, MARCH, "3"),
        (3, JANUARY, "4"),
    ]


def test_sites_merge_or_conflict_when_second_source_arrives(land, catch_up, warehouse):
    def ingest_and_collect(*batch):
        land(
            "retailer_site",
            "retailer_site_code source_system city country_code",
            *batch,
        )
        catch_up("sites")
        sites_df = warehouse.read(master_data.RECONCILED_SITES)
        return collect_sorted(
            sites_df.select(
                "retailer_site_code", "status", "conflict_count", "city", "country_code"
            )
        )

    assert ingest_and_collect(
        (1, "sales", "Elm", None), (2, "crm", "Oak", 4), (3, "web", "Ash", 4)
    ) == [
        (1, "sales_only", 0, "Elm", None),
        (2, "crm_only", 0, "Oak", 4),
    ]
    assert ingest_and_collect(
        (1, "sales", "Elm", None), (1, "crm", None, 7), (2, "sales", "oak", 4)
    ) == [
        (1, "merged", 0, "Elm", 7),
        (2, "conflict", 1, None, 4),
    ]
    inconsistent_rows = [
        (1, "sales", "Fir", None),
        (4, "crm", "Ash", 4),
        (4, "crm", "Yew", 4),
    ]
    assert ingest_and_collect(*inconsistent_rows, (4, "sales", "Ash", 4)) == [
        (1, "merged", 0, "Elm", 7),
        (2, "conflict", 1, None, 4),
        (4, "sales_only", 0, "Ash", 4),
    ]
    rejected_df = warehouse.read(rejects_of(master_data.RECONCILED_SITES))
    assert (
        collect_sorted(
            rejected_df.select(
                "retailer_site_code", "source_system", "city", "country_code"
            )
        )
        == inconsistent_rows
    )


def test_corrected_order_is_reaggregated_and_empty_groups_are_removed(
    land, catch_up, warehouse
):
    def ingest_and_collect(*batch):
        land(
            "order_header",
            "order_number extracted_at order_date order_method_code",
            *batch,
        )
        catch_up("daily_orders")
        return collect_sorted(warehouse.read(daily_orders.DAILY_ORDERS))

    initial_totals = ingest_and_collect(
        (1, FEBRUARY, "2024-01-24", 1), (2, FEBRUARY, "2024-01-25", None)
    )
    assert initial_totals == [
        (date(2024, 1, 24), 1, 1, 1),
        (date(2024, 1, 25), None, 1, 0),
    ]
    assert ingest_and_collect(
        (2, MARCH, "2024-01-24", 1), (1, JANUARY, "2023-05-05", 9)
    ) == [(date(2024, 1, 24), 1, 2, 1)]
    assert ingest_and_collect(
        (1, MARCH, "2024-02-30", 1), (2, MARCH, "2024-01-24", 1)
    ) == [(date(2024, 1, 24), 1, 1, 1)]


@pytest.mark.parametrize("commits_first", [False, True])
def test_batch_replay_after_crash_is_idempotent(
    land, catch_up, warehouse, monkeypatch, commits_first
):
    original_commit = Transaction.commit

    def crash_on_commit(txn):
        if commits_first:
            original_commit(txn)
        raise InterruptedError

    land(
        "order_header",
        "order_number extracted_at order_date",
        (1, JANUARY, "2024-01-01"),
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(Transaction, "commit", crash_on_commit)
        catch_up("daily_orders")
    catch_up("daily_orders")
    assert collect_sorted(warehouse.read(daily_orders.DAILY_ORDERS)) == [
        (date(2024, 1, 1), None, 1, 0)
    ]
    assert warehouse.snapshot().version == 1


def test_returns_join_order_lines_regardless_of_arrival_order(
    land, catch_up, warehouse
):
    earliest = MARCH - timedelta(days=120)
    latest = MARCH + timedelta(days=60)
    epsilon = timedelta(microseconds=1)
    batches = [
        ([], [earliest, earliest - epsilon]),
        ([(1, MARCH, 5, 3), (2, MARCH, None, 3)], [MARCH]),
        ([], [latest, latest + epsilon]),
        ([(1, MARCH, 5, 3)], [earliest]),
    ]
    for returns, line_timestamps in batches:
        land(
            "returned_item",
            "return_code extracted_at order_detail_code return_quantity",
            *returns,
        )
        lines = [(5, ts, Decimal(2)) for ts in line_timestamps]
        land("order_details", "order_detail_code extracted_at unit_sale_price", *lines)
        catch_up("refunds")
    matched_df = warehouse.read(refunds.REFUNDS).select(
        "return_code", "line_extracted_at", "refund"
    )
    assert collect_sorted(matched_df) == [
        (1, earliest, 6),
        (1, MARCH, 6),
        (1, latest, 6),
    ]


def test_each_forecast_file_is_loaded_and_audited_once(landing, catch_up, warehouse):
    # Synthetic files; the first contains deliberately malformed lines.
    files = {
        "a.csv": "P,Y,M,V\n8,2024,1,5\n\n8,2024,1,NA\nNA,2024,1,5\nP,Y,M,V\n",
        "b.csv": "\n9,2024,13,-2",
        "c.csv": "P",
        "2024/q1/a.csv": "P,Y,M,V\n" + "8,2024,1,1\n" * 20_003 + "broken\n",
    }
    for name, text in files.items():
        file = Path(landing.folder, "forecast", name)
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(text)
        catch_up("forecasts")

    assert collect_sorted(warehouse.read(forecast_files.FORECAST_FILES)) == [
        ("forecast/2024/q1/a.csv", 20_003, 1, 20_003),
        ("forecast/a.csv", 2, 2, 5),
        ("forecast/b.csv", 1, 0, -2),
    ]
    assert warehouse.read(forecast_files.LANDED_FORECASTS).count() == 20_006
    assert collect_sorted(
        warehouse.read(rejects_of(forecast_files.LANDED_FORECASTS))
    ) == [
        ("forecast/2024/q1/a.csv", 20_005, "broken", "field_count"),
        ("forecast/a.csv", 5, "NA,2024,1,5", "missing_key"),
        ("forecast/a.csv", 6, "P,Y,M,V", "not_integer"),
    ]
