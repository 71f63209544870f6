"""Test snapshot loads, reject replays and purges against row-by-row reference implementations."""

from collections import Counter
from datetime import datetime
from decimal import Decimal

from starloom.definitions import with_dependencies
from starloom.plans import model
from starloom.plans.loads.incremental import incremental_line_load, load_snapshot
from starloom.plans.loads.upkeep import purge_superseded_versions, replay_rejected_rows
from starloom.sources.extracts import Extracts, get_business_key
from starloom.warehouse.replay import superseded_of
from starloom.warehouse.store import rejects_of
from tests.support import connect_duckdb, sort_rows, collect_sorted, write_extracts

# Per-table queries for rows with matching lookups. Each returns extracted_at, the converted payload and a validity flag.
CANDIDATES = {
    "Product": "-- uses: product_candidates\nFROM product_candidates",
    "Sales_Staff": "-- uses: staff_candidates\nFROM staff_candidates",
    "Retailer": "-- uses: retailer_candidates\nFROM retailer_candidates",
    "Retailer_Contact": "-- uses: contact_candidates\nFROM contact_candidates",
    "Orders": "-- uses: order_candidates\nFROM order_candidates",
    "Order_Details": """
        SELECT extracted_at, * EXCLUDE (extracted_at) RENAME (product_number AS PRODUCT_id),
               (greatest(abs(unit_cost), abs(unit_price), abs(unit_sale_price)) >= 1000000000000000) IS NOT TRUE
        FROM order_details""",
    "Returns": """
        SELECT extracted_at, * EXCLUDE (extracted_at), (length(return_date) > 30) IS NOT TRUE FROM returned_item""",
    "Sales_Target": """
        SELECT NULL, id, sales_staff_code AS SALES_STAFF_id, product_number AS PRODUCT_id,
               (length(retailer_name) > 80) IS NOT TRUE
        FROM sales_target""",
}
LINKS = (model.PRODUCT_LINK, model.SELLER_LINK, model.CONTACT_LINK)
LOOKUPS = [
    {"source_table": "product_type", "code": 1, "product_line_code": 1},
    {"source_table": "product_line", "code": 1},
]


def query_candidates(extracts_dir):
    """Yield each table name with its (business key, timestamp, payload dict, is_valid) rows, sorted by key and time."""
    with connect_duckdb(extracts_dir) as conn:
        for table, sql in CANDIDATES.items():
            result = conn.sql(f"FROM ({with_dependencies(sql)}) ORDER BY 2, 1")
            yield table, [
                (row[1], row[0], dict(zip(result.columns[1:], row[1:-1])), row[-1])
                for row in result.fetchall()
            ]


def latest_extractions(extracts_dir, table, cutoff):
    with connect_duckdb(extracts_dir) as conn:
        sql = f"SELECT {get_business_key(table)}, max(extracted_at) FROM {table} WHERE extracted_at < ? GROUP BY 1"
        return set(conn.execute(sql, [cutoff]).fetchall())


def test_snapshots_store_exactly_the_changed_rows(job_runs, any_extracts):
    tables = dict(query_candidates(any_extracts))
    latest_versions = {}
    stored_rows = []
    counts = Counter()
    for cutoff in (datetime(2024, 1, 1), datetime(2025, 1, 1), datetime.max):
        for spec in model.VERSIONED:
            extractions = latest_extractions(any_extracts, spec.source, cutoff)
            snapshot = {
                key: rest
                for key, ts, *rest in tables[spec.name]
                if (key, ts) in extractions
            }
            for key, (payload, is_valid) in snapshot.items():
                _, prev_payload = latest_versions.get((spec.name, key), (0, None))
                if is_valid and payload != prev_payload:
                    counts[spec.name] += 1
                    latest_versions[spec.name, key] = counts[spec.name], payload
                    changed_count = prev_payload and sum(
                        payload[name] != prev_payload[name] for name in payload
                    )
                    row = [
                        spec.name,
                        counts[spec.name],
                        key,
                        min(cutoff, model.DEFAULT_LOAD_TIME),
                        changed_count,
                    ]
                    stored_rows.append(
                        (
                            row,
                            [
                                payload[link.column] if link in spec.links else None
                                for link in LINKS
                            ],
                            {},
                        )
                    )
        for _, parent_keys, foreign_keys in stored_rows:
            for link, parent_key in zip(LINKS, parent_keys):
                foreign_keys[link] = (
                    None
                    if parent_key is None
                    else foreign_keys.get(link)
                    or latest_versions.get((link.table, parent_key), [0])[0]
                )
    expected = sort_rows(
        (*row, *foreign_keys.values()) for row, _, foreign_keys in stored_rows
    )
    assert job_runs.rows("load_changed_snapshots", any_extracts) == expected


def test_unchanged_snapshot_adds_no_rows_or_rejects(spark, awkward_extracts, warehouse):
    def load_snapshot_and_count(day):
        load_snapshot(
            Extracts(spark, awkward_extracts),
            warehouse,
            [model.PRODUCT],
            datetime(2025, 3, day),
        )
        return (
            warehouse.read("Product").count(),
            warehouse.read(rejects_of("Product")).count(),
        )

    initial_counts = load_snapshot_and_count(2)
    assert all(initial_counts) and load_snapshot_and_count(3) == initial_counts


def test_incremental_load_picks_up_new_rows_in_open_year(spark, tmp_path, warehouse):
    lines = [
        {"order_detail_code": month, "extracted_at": datetime(2024, month, 1)}
        for month in (1, 2)
    ]
    for row_count in (1, 2, 2):
        extracts_dir = write_extracts(
            tmp_path / str(row_count), order_details=lines[:row_count]
        )
        stored_df = incremental_line_load(spark, extracts_dir, warehouse.root)
    assert collect_sorted(
        stored_df.select("SK_ORDER_DETAIL_id", "ORDER_DETAIL_id")
    ) == [(1, 1), (2, 2)]


def test_replay_assigns_keys_to_non_superseded_rejects_and_repairs_foreign_keys(
    job_runs, any_extracts
):
    tables = dict(query_candidates(any_extracts))
    expected = []
    ref_counts = Counter(
        (link.table, payload[link.column])
        for table, rows in tables.items()
        for link in set(LINKS) & set(model.TABLES[table].links)
        for _, _, payload, is_valid in rows
        if is_valid
    )
    for table, rows in tables.items():
        accepted = {key: ts for key, ts, _, is_valid in rows if is_valid}
        rejected = [(key, ts) for key, ts, _, is_valid in rows if not is_valid]
        replayed = [
            (key, ts)
            for key, ts in rejected
            if key not in accepted or accepted[key] < ts
        ]
        keyed_rows = list(enumerate(replayed, start=len(rows) - len(rejected) + 1))
        latest_sks = {key: sk for sk, (key, _) in keyed_rows if key not in accepted}
        expected += [(table, *row, None, 0) for row in rejected if row not in replayed]
        expected += [
            (
                table,
                *row,
                sk,
                ref_counts[table, row[0]] * (latest_sks.get(row[0]) == sk),
            )
            for sk, row in keyed_rows
        ]
    report = job_runs.rows("replay_rejected_rows", any_extracts)
    assert sort_rows(row[:3] + row[4:] for row in report) == sort_rows(expected)
    assert all(row[3] >= 1 for row in report)


def test_replay_nullifies_only_invalid_values_and_is_idempotent(
    spark, tmp_path, warehouse
):
    product = {"product_number": 8, "product_type_code": 1, "product_name": "tent"}
    products = [
        product | {"margin": 35.0, "product_image": "x" * 61},
        product | {"product_number": 9, "margin": 35.0},
        product | {"product_number": 9, "extracted_at": datetime(2024, 1, 1)},
    ]
    lines = [
        {
            "order_detail_code": code,
            "product_number": 8,
            "unit_price": Decimal(10**code),
        }
        for code in (1, 15)
    ]
    extracts_dir = write_extracts(
        tmp_path / "extracts",
        product=products,
        order_details=lines,
        lookup_rows=LOOKUPS,
    )
    for _ in range(2):
        report_df = replay_rejected_rows(spark, extracts_dir, warehouse.root).drop(
            "extracted_at"
        )
        assert collect_sorted(report_df) == [
            ("Order_Details", 15, 1, 2, 0),
            ("Product", 8, 2, 2, 1),
            ("Product", 9, 1, None, 0),
        ]
        replayed_df = (
            warehouse.read("Product")
            .filter("PRODUCT_id = 8")
            .select("Timestamp", "PRODUCT_name", "PRODUCT_image")
        )
        assert collect_sorted(replayed_df) == [(datetime(2025, 3, 3), "tent", None)]
        stored_lines_df = warehouse.read("Order_Details").select(
            "UNIT_PRICE_money", "SK_PRODUCT_id"
        )
        assert collect_sorted(stored_lines_df) == [(None, 2), (10, 2)]
    assert [
        warehouse.read(get_table_name("Product")).count()
        for get_table_name in (rejects_of, superseded_of)
    ] == [0, 1]


def test_purge_is_idempotent(spark, tmp_path, warehouse):
    history = [
        {"product_number": 8, "extracted_at": datetime(2023, month, 1)}
        for month in (1, 2)
    ]
    products = [record | {"product_type_code": 1} for record in history]
    lines = [record | {"order_detail_code": 1} for record in history]
    extracts_dir = write_extracts(
        tmp_path / "extracts",
        product=products,
        order_details=lines,
        lookup_rows=LOOKUPS,
    )
    retained_rows = collect_sorted(
        purge_superseded_versions(spark, extracts_dir, warehouse.root)
    )
    version = warehouse.snapshot().version
    assert [row[:2] for row in retained_rows] == [("Order_Details", 2), ("Product", 2)]
    assert (
        collect_sorted(purge_superseded_versions(spark, extracts_dir, warehouse.root))
        == retained_rows
    )
    assert warehouse.snapshot().version == version
