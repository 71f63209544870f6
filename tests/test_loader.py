from contextlib import suppress
from dataclasses import replace
from datetime import datetime

import pytest

from starloom.operators.reconcile import ConflictError, reconcile
from starloom.warehouse.catalog import get_key_versions
from starloom.warehouse.linking import repair_links
from starloom.warehouse.loader import Loader, RejectedRowsError
from starloom.warehouse.spec import Link, TableSpec
from starloom.warehouse.store import (
    SchemaMismatchError,
    TableExistsError,
    conflicts_table_name,
    rejects_of,
)
from tests.support import create_df, collect_sorted

MONDAY = datetime(2024, 1, 1)
TUESDAY = datetime(2024, 1, 2)

GOODS = TableSpec("Goods", "goods", width=2, business_key="PRODUCT_id")
SALES = TableSpec(
    "Sales",
    "sales",
    width=2,
    business_key="ORDER_DETAIL_id",
    links=(Link("PRODUCT_id", "Goods"),),
)
SPECS = [GOODS, SALES]


@pytest.fixture
def loader(spark):
    def make_loader(goods=(), sales=(), load_time=MONDAY, **options):
        sources = {
            "goods": create_df(
                spark, "product_name string, product_number long", goods
            ),
            "sales": create_df(
                spark, "order_detail_code long, product_number long", sales
            ),
        }
        return Loader(sources.get, load_time, **options)

    return make_loader


def test_create_adds_surrogate_keys_timestamps_and_links_and_quarantines_rejects(
    loader, warehouse
):
    goods = [("tent", 20), ("x" * 81, 15), ("y" * 81, None), ("lamp", 10)]
    with warehouse.draft() as draft:
        loader(goods, sales=[(3, 20), (1, 15), (2, None)]).create(draft, [SALES, GOODS])

    assert warehouse.read("Goods").columns == [
        "SK_PRODUCT_id",
        "Timestamp",
        "PRODUCT_id",
        "PRODUCT_name",
    ]
    assert collect_sorted(warehouse.read("Goods")) == [
        (1, MONDAY, 10, "lamp"),
        (2, MONDAY, 20, "tent"),
    ]
    assert collect_sorted(warehouse.read("Sales").drop("Timestamp")) == [
        (1, 1, 15, 0),
        (2, 2, None, None),
        (3, 3, 20, 2),
    ]
    assert collect_sorted(warehouse.read(rejects_of("Goods"))) == [
        (MONDAY, "x" * 81, 15, "PRODUCT_name: too_long"),
        (MONDAY, "y" * 81, None, "PRODUCT_id: missing_key; PRODUCT_name: too_long"),
    ]
    assert collect_sorted(warehouse.read(rejects_of("Sales"))) == []


def test_surrogate_keys_are_deterministic_when_business_key_and_version_tie(
    spark, warehouse
):
    spec = replace(GOODS, versioned_by="extract")
    goods = [(8, name, 1) for name in "abcdef"]

    def load_and_collect(rows):
        sources = {
            "goods": create_df(
                spark, "product_number long, product_name string, extract int", rows
            )
        }
        with warehouse.draft() as draft:
            Loader(sources.get, MONDAY).refresh(draft, [spec])
        return collect_sorted(draft.read("Goods"))

    assert load_and_collect(goods) == load_and_collect(goods[::-1])


def test_create_raises_when_table_exists(loader, warehouse):
    with warehouse.draft() as draft:
        loader().create(draft, [GOODS])
    with pytest.raises(TableExistsError), warehouse.draft() as draft:
        loader().create(draft, SPECS)


def test_refresh_resets_surrogate_keys_and_preserves_other_tables(
    spark, loader, warehouse
):
    warehouse.publish("Other", spark.range(2))
    with warehouse.draft() as draft:
        loader([("old", 1), ("old", 2), ("x" * 81, 3)], [(1, 2)]).create(draft, SPECS)
    for _ in range(2):
        with warehouse.draft() as draft:
            loader([("new", 2)], [(1, 2)], load_time=TUESDAY).refresh(draft, SPECS)
        assert collect_sorted(warehouse.read("Goods")) == [(1, TUESDAY, 2, "new")]
        assert collect_sorted(warehouse.read("Sales")) == [(1, TUESDAY, 1, 2, 1)]
    assert collect_sorted(warehouse.read(rejects_of("Goods"))) == []
    assert warehouse.read("Other").count() == 2


def test_failed_strict_refresh_writes_nothing(loader, warehouse):
    with warehouse.draft() as draft:
        loader([("old", 1)], strict=True).create(draft, SPECS)
    with pytest.raises(
        RejectedRowsError, match="1 of Goods.*too_long"
    ), warehouse.draft() as draft:
        loader([("x" * 81, 1)], [(1, 1)], strict=True).refresh(draft, SPECS)
    assert collect_sorted(warehouse.read("Goods")) == [(1, MONDAY, 1, "old")]
    assert warehouse.snapshot().unused_folders() == []


def test_conflicts_are_quarantined_or_raise_in_strict_mode(spark, warehouse):
    left_df, right_df = (
        create_df(
            spark, "product_number long, product_name string", [(1, name), (2, "c")]
        )
        for name in "ab"
    )
    get_source = {"goods": reconcile(left_df, right_df, "product_number")}.get
    with warehouse.draft() as draft:
        with pytest.raises(ConflictError, match="product_name"):
            Loader(get_source, MONDAY, strict=True).create(draft, [GOODS])
        Loader(get_source, MONDAY).create(draft, [GOODS])
    assert collect_sorted(warehouse.read("Goods")) == [(1, MONDAY, 2, "c")]
    assert collect_sorted(warehouse.read(conflicts_table_name("goods"))) == [
        (1, "product_name", "a", "b")
    ]


def test_append_continues_key_sequence_and_repair_updates_only_unresolved_links(
    loader, warehouse
):
    with warehouse.draft() as draft:
        loader([("first", 8)], [(1, 8), (2, 9), (3, 7)]).append(draft, SPECS, "monday")
    for _ in range(2):
        with warehouse.draft() as draft:
            loader([("second", 8), ("late", 9)], [(4, 8)], load_time=TUESDAY).append(
                draft, SPECS, "tuesday"
            )
            repair_links(draft, SALES)

    snapshot = warehouse.snapshot()
    assert snapshot.version == 2
    assert collect_sorted(snapshot.read("Sales")) == [
        (1, MONDAY, 1, 8, 1),
        (2, MONDAY, 2, 9, 3),
        (3, MONDAY, 3, 7, 0),
        (4, TUESDAY, 4, 8, 2),
    ]
    assert collect_sorted(get_key_versions(snapshot, GOODS, "08")) == [
        (1, MONDAY, 8, "first"),
        (2, TUESDAY, 8, "second"),
    ]
    assert collect_sorted(get_key_versions(snapshot, GOODS, "eight")) == []


@pytest.mark.parametrize(
    "load, compacted",
    [(Loader.append, False), (Loader.refresh, False), (Loader.refresh, True)],
)
def test_repair_does_not_rewrite_resolved_rows(loader, warehouse, load, compacted):
    def get_resolved_sale_files():
        return collect_sorted(
            warehouse.read("Sales")
            .filter("ORDER_DETAIL_id = 1")
            .select("_metadata.file_path")
        )

    with warehouse.draft() as draft:
        load(loader([("tent", 8)], [(1, 8), (2, 9), (3, 10)]), draft, SPECS)
        if compacted:
            draft.compact("Sales")
    original_files = get_resolved_sale_files()
    for late_product in (9, 10):
        with warehouse.draft() as draft:
            loader([("late", late_product)]).append(draft, [GOODS])
            repair_links(draft, SALES)
    assert get_resolved_sale_files() == original_files
    assert collect_sorted(
        warehouse.read("Sales").select("ORDER_DETAIL_id", "SK_PRODUCT_id")
    ) == [(1, 1), (2, 2), (3, 3)]


def test_append_continues_key_sequence_of_table_written_outside_loader(
    spark, loader, warehouse
):
    schema = "SK_PRODUCT_id long, Timestamp timestamp_ntz, PRODUCT_id long, PRODUCT_name string"
    warehouse.publish("Goods", create_df(spark, schema, [(41, MONDAY, 1, "migrated")]))
    with warehouse.draft() as draft:
        loader([("new", 1)]).append(draft, [GOODS])
    assert collect_sorted(warehouse.read("Goods").select("SK_PRODUCT_id")) == [
        (41,),
        (42,),
    ]


def test_append_raises_on_schema_mismatch(loader, warehouse):
    narrower_spec = TableSpec(
        "Goods", "goods", width=1, business_key="PRODUCT_id", excluded=("PRODUCT_name",)
    )
    with warehouse.draft() as draft:
        loader([("a", 1)]).create(draft, [GOODS])
    with pytest.raises(SchemaMismatchError), warehouse.draft() as draft:
        loader([("a", 1)]).append(draft, [narrower_spec])


def test_self_referencing_link_resolves_against_existing_and_new_rows(spark, warehouse):
    link = Link("MANAGER_id", target_column="SALES_STAFF_id")
    spec = TableSpec(
        "Staff", "staff", width=2, business_key="SALES_STAFF_id", links=(link,)
    )
    for staff_batch in ([(5, None), (6, 5)], [(7, 6), (8, 8)]):
        sources = {
            "staff": create_df(
                spark, "sales_staff_code long, manager_code long", staff_batch
            )
        }
        with warehouse.draft() as draft:
            Loader(sources.get, MONDAY).append(draft, [spec])
    links_df = warehouse.read("Staff").select("SK_SALES_STAFF_id", "SK_MANAGER_id")
    assert collect_sorted(links_df) == [(1, None), (2, 1), (3, 2), (4, 4)]


def stop_after_sales(spec):
    if spec is SALES:
        raise InterruptedError


def collect_tables(warehouse):
    return [
        collect_sorted(warehouse.read(spec.name).drop("Timestamp")) for spec in SPECS
    ]


def test_interrupted_refresh_keeps_old_data_visible_and_resume_writes_only_remaining_tables(
    loader, warehouse
):
    loader([("old", 8)], [(1, 8)]).refresh_resumably(warehouse, SPECS, "first")
    inputs = ([("lamp", 5), ("tent", 8)], [(1, 8), (2, 9)])
    written_specs = []
    with suppress(InterruptedError):
        loader(*inputs).refresh_resumably(warehouse, SPECS, "second", stop_after_sales)
    assert collect_tables(warehouse) == [[(1, 8, "old")], [(1, 1, 8, 1)]]
    assert all("/Sales/" in folder for folder in warehouse.snapshot().unused_folders())

    loader(*inputs).refresh_resumably(warehouse, SPECS, "second", written_specs.append)
    assert written_specs == [SALES]
    assert collect_tables(warehouse) == [
        [(1, 5, "lamp"), (2, 8, "tent")],
        [(1, 1, 8, 2), (2, 2, 9, 0)],
    ]


def test_refresh_resumes_only_incomplete_load_with_same_id(loader, warehouse):
    with suppress(InterruptedError):
        loader([("stopped", 8)]).refresh_resumably(
            warehouse, SPECS, "monday", stop_after_sales
        )
    for name in ("other extracts", "after the finish"):
        loader([(name, 8)]).refresh_resumably(warehouse, SPECS, "tuesday")
        assert collect_tables(warehouse) == [[(1, 8, name)], []]


def test_strict_resumable_refresh_validates_all_tables_before_writing(
    loader, warehouse
):
    loader([("old", 8)], [(1, 8)]).refresh_resumably(warehouse, SPECS, "first")
    version = warehouse.snapshot().version
    with pytest.raises(RejectedRowsError, match="1 of Sales"):
        loader([("new", 5)], [(None, 8)], strict=True).refresh_resumably(
            warehouse, SPECS, "second"
        )
    assert (warehouse.snapshot().version, warehouse.snapshot().unused_folders()) == (
        version,
        [],
    )
