"""Tests for the records that the rail loads write, reject and preserve."""

from datetime import date, datetime

import pytest

from tallyloom.plans.rail import queries, rolling_stock
from tallyloom.sources.inputs import read_input
from tests.support import InputFolder, collect_sorted_rows

NOON = datetime(2024, 5, 1, 12)


def make_feed_message(feed_id, **values):
    return {
        "feed_id": feed_id,
        "sent_at": NOON,
        "train_number": "T1",
        "car_number": 1,
        "attach_date": NOON,
        **values,
    }


def test_invalid_timestamp_rejects_shipment_and_invalid_date_rejects_only_stop(
    spark, inputs, warehouse, output_dir
):
    inputs.add(
        "rail_feed",
        [
            make_feed_message(
                1,
                shipment_id=1,
                shipped_at="old and bad",
                route=[(10001, "01.05.2024")],
            ),
            make_feed_message(
                2,
                shipment_id=1,
                route=[(10001, "31.02.2024"), None, (10002, "03.05.2024")],
            ),
            make_feed_message(
                3,
                shipment_id=2,
                shipped_at="2024-05-01 12:00:00",
                route=[(10003, "01.05.2024")],
            ),
            make_feed_message(
                4, shipment_id=3, shipped_at="01.05.2024 12:00:00", route=[]
            ),
        ],
    )
    stops = collect_sorted_rows(
        queries.load_freight(spark, inputs.path, output_dir),
        "shipment_id",
        "stop_no",
        "date_arrival",
    )
    assert stops == [(1, 2, None), (1, 3, date(2024, 5, 3)), (3, 0, None)]
    assert collect_sorted_rows(
        warehouse.read("rejected_shipments"), "shipment_id", "reason"
    ) == [(2, "bad_shipped_at")]
    assert collect_sorted_rows(warehouse.read("rejected_stops")) == [
        (1, 1, 10001, "31.02.2024", "bad_date_arrival")
    ]


def test_rolling_stock_keys_are_stable_across_reruns_and_interruptions(
    spark, inputs, warehouse, output_dir, stop_before_publishing
):
    def collect_tables():
        return {
            name: collect_sorted_rows(warehouse.read(name))
            for name in warehouse.current().tables
        }

    invalid_message = make_feed_message(9, detach_date=NOON)
    inputs.add(
        "rail_feed",
        [
            make_feed_message(
                1, car_type=3, date_entry=date(2020, 1, 1), shipment_id=5
            ),
            invalid_message,
            invalid_message,
        ],
    )
    (initial_row,) = queries.load_rolling_stock(
        spark, inputs.path, output_dir
    ).collect()
    initial_tables = collect_tables()
    queries.load_rolling_stock(spark, inputs.path, output_dir)
    assert collect_tables() == initial_tables

    inputs.add("rail_feed", [make_feed_message(2), make_feed_message(3, car_number=2)])
    stop_before_publishing()
    with pytest.raises(InterruptedError):
        queries.load_rolling_stock(spark, inputs.path, output_dir)
    assert collect_tables() == initial_tables

    updated_row, inserted_row = (
        queries.load_rolling_stock(spark, inputs.path, output_dir)
        .orderBy("car_number")
        .collect()
    )
    assert (
        updated_row[:5] == initial_row[:5]
        and inserted_row.car_id > updated_row.car_id
        and inserted_row.coupling_id > updated_row.coupling_id
    )
    assert (updated_row.car_type, updated_row.date_entry, updated_row.shipment_id) == (
        1,
        None,
        None,
    )
    assert collect_sorted_rows(
        warehouse.read("rejected_messages"), "feed_id", "reason"
    ) == [(9, "detached_too_early")]


def test_merge_trains_is_idempotent(spark, inputs, warehouse):
    inputs.add(
        "rail_feed",
        [
            make_feed_message(1, arrival_station=10001),
            make_feed_message(2, train_number="T2"),
            make_feed_message(3),
            make_feed_message(4, train_number="T3"),
        ],
    )
    feed_df = read_input(spark, inputs.path, "rail_feed")
    rolling_stock.merge_trains(warehouse, feed_df.filter("feed_id <= 2"))
    first_run_df, rerun_df = (
        rolling_stock.merge_trains(warehouse, feed_df.filter("feed_id > 2"))
        for _ in range(2)
    )
    assert collect_sorted_rows(first_run_df, "train_number", "action") == [
        ("T1", "updated"),
        ("T2", "kept"),
        ("T3", "inserted"),
    ]
    assert collect_sorted_rows(rerun_df, "train_number", "action") == [
        ("T1", "unchanged"),
        ("T2", "kept"),
        ("T3", "unchanged"),
    ]
    assert collect_sorted_rows(first_run_df.drop("action")) == collect_sorted_rows(
        rerun_df.drop("action")
    )


def test_backfill_preserves_other_shipment_columns(
    spark, inputs, warehouse, output_dir
):
    inputs.add(
        "rail_feed",
        [
            make_feed_message(1, shipment_id=1, shipped_at="01.05.2024 12:00:00"),
            make_feed_message(2),
            make_feed_message(3, car_number=2, shipment_id=2),
        ],
    )
    queries.load_freight(spark, inputs.path, output_dir)
    original_rows = collect_sorted_rows(warehouse.read("shipments"))
    linked_df = queries.backfill_shipment_links(spark, inputs.path, output_dir)
    assert collect_sorted_rows(linked_df, "shipment_id", "car_number") == [
        (1, None),
        (2, 2),
    ]
    assert (
        collect_sorted_rows(warehouse.read("shipments").drop("coupling_id"))
        == original_rows
    )


def test_railway_closure_publishes_remaining_stations(
    spark, inputs, warehouse, output_dir
):
    route = [(13000, None), (None, None), (14000, None)]
    inputs.add(
        "rail_feed",
        [
            make_feed_message(
                1,
                shipment_id=1,
                departure_station=13999,
                arrival_station=15000,
                route=route,
            )
        ],
    )
    queries.load_freight(spark, inputs.path, output_dir)
    routes_df = warehouse.read("routes")
    queries.close_unused_railways(spark, inputs.path, output_dir)
    assert collect_sorted_rows(warehouse.read("stations"), "station_code") == [
        (13000,),
        (13999,),
        (14000,),
    ]
    assert collect_sorted_rows(warehouse.read("routes")) == collect_sorted_rows(
        routes_df
    )
    for _ in range(2):
        remaining_df = queries.close_railway(spark, inputs.path, output_dir)
        assert (
            collect_sorted_rows(remaining_df, "stop_no") == [(2,), (3,)]
            and remaining_df.dtypes == routes_df.dtypes
        )
        assert collect_sorted_rows(warehouse.read("stations"), "station_code") == [
            (14000,)
        ]


def test_late_batch_does_not_overwrite_newer_rolling_stock(spark, tmp_path, output_dir):
    newer_message = make_feed_message(
        10, car_type=3, arrival_station=2, date_entry=date(2020, 1, 1)
    )
    older_message = make_feed_message(5, car_type=4, arrival_station=1, shipment_id=9)
    for message in (newer_message, older_message):
        folder = InputFolder(tmp_path / f"batch-{message['feed_id']}")
        folder.add("rail_feed", [message])
        stored_df = queries.load_rolling_stock(spark, folder.path, output_dir)
    columns = ("car_type", "arrival_station", "date_entry", "shipment_id")
    assert collect_sorted_rows(stored_df, *columns) == [(3, 2, date(2020, 1, 1), None)]


def test_build_database_applies_latest_waybill_and_preserves_keys(
    spark, inputs, warehouse, output_dir
):
    def make_waybill(waybill_id, shipment_id, sender_id):
        return {
            "waybill_id": waybill_id,
            "shipment_id": shipment_id,
            "sender_id": sender_id,
        }

    inputs.add("rail_clients", [{"client_id": 1, "client_name": "Mill"}])
    inputs.add(
        "rail_discounts",
        [
            {"discount_id": n, "client_id": client_id}
            for n, client_id in enumerate([1, 1, 8, None, None])
        ],
    )
    inputs.add("rail_waybills", [make_waybill(1, 20, 1), make_waybill(2, 99, 1)])
    inputs.add(
        "rail_feed",
        [make_feed_message(n, shipment_id=10 * n, arrival_station=n) for n in (1, 2)],
    )
    columns = ("shipment_id", "sender_name", "couplings", "arrival_station")
    overview_df = queries.build_database(spark, inputs.path, output_dir)
    assert collect_sorted_rows(overview_df, *columns) == [
        (10, None, 0, None),
        (20, "Mill", 1, 2),
    ]
    assert collect_sorted_rows(warehouse.read("rejected_discounts"), "reason") == [
        ("second_discount",),
        ("unknown_client",),
    ]
    keys = collect_sorted_rows(
        warehouse.read("couplings"), "coupling_id", "train_id", "car_id"
    )

    inputs.add("rail_waybills", [make_waybill(3, 20, 8)])
    assert collect_sorted_rows(
        queries.build_database(spark, inputs.path, output_dir), *columns
    ) == [(10, None, 1, 1)]
    assert (
        collect_sorted_rows(
            warehouse.read("couplings"), "coupling_id", "train_id", "car_id"
        )
        == keys
    )
    assert collect_sorted_rows(warehouse.read("rejected_waybills"), "reason") == [
        ("unknown_sender",),
        ("unknown_shipment",),
    ]
    assert collect_sorted_rows(
        warehouse.read("rejected_shipments"), "shipment_id", "reason"
    ) == [(20, "bad_waybill")]
    assert collect_sorted_rows(
        warehouse.read("rejected_messages"), "feed_id", "reason"
    ) == [(2, "unknown_shipment")]


def test_retire_cars_is_idempotent(spark, inputs, warehouse, output_dir):
    old_car = {"date_entry": date(2000, 1, 1)}
    detached_car = {"detach_date": datetime(2024, 6, 1)}
    cars = [{**old_car, **detached_car}, old_car, detached_car]
    inputs.add(
        "rail_feed",
        [
            make_feed_message(number, car_number=number, **car)
            for number, car in enumerate(cars, 1)
        ],
    )
    outcomes = collect_sorted_rows(
        queries.retire_cars(spark, inputs.path, output_dir).drop("date_entry")
    )
    assert outcomes == [
        (1, 0, "deleted", False),
        (2, 1, "refused", True),
        (3, 0, "kept", True),
    ]
    first_run_version = warehouse.current()
    queries.retire_cars(spark, inputs.path, output_dir)
    for name in ("cars", "passports", "couplings", "trains"):
        assert collect_sorted_rows(warehouse.read(name)) == collect_sorted_rows(
            first_run_version.read(name)
        )


def test_merge_trains_applies_incoming_batch_regardless_of_age(
    spark, tmp_path, output_dir
):
    merged_rows = []
    for feed_id, station in [(5, 1), (9, 1), (2, 7)]:
        folder = InputFolder(tmp_path / f"batch-{feed_id}")
        folder.add("rail_feed", [make_feed_message(feed_id, arrival_station=station)])
        merged_rows += collect_sorted_rows(
            queries.merge_trains(spark, folder.path, output_dir),
            "arrival_station",
            "action",
        )
    assert merged_rows == [(1, "inserted"), (1, "unchanged"), (7, "updated")]
