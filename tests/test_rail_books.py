"""Tests for procedures and reports on the stored rail database. All clients are fictional."""

import shutil
from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyloom.operators.checks import IntegrityError
from tallyloom.plans.rail import book_queries, procedures, queries
from tests.support import InputFolder, collect_sorted_rows
from tests.test_rail import NOON, make_feed_message

EVENING = datetime(2024, 5, 1, 21)
TERMINUS = 13001
HALT = 13002
UNUSED = 13003
ABROAD = 14001


@pytest.fixture(scope="module")
def built_dir(spark, tmp_path_factory):
    """Build a database with one two-car train from TERMINUS, carrying a shipment routed via HALT and ABROAD."""
    folder = tmp_path_factory.mktemp("rail")
    inputs = InputFolder(folder / "inputs")
    shipment_fields = {"shipment_id": 10, "route": [(HALT, None), (ABROAD, None)]}
    inputs.add(
        "rail_clients",
        [
            {"client_id": 1, "client_name": "Mill"},
            {"client_id": 2, "client_name": "Mine"},
        ],
    )
    inputs.add("rail_discounts", [{"discount_id": 7, "client_id": 1}])
    inputs.add("rail_waybills", [{"waybill_id": 1, "shipment_id": 10, "sender_id": 2}])
    departures = enumerate([UNUSED, TERMINUS], 1)
    inputs.add(
        "rail_feed",
        [
            make_feed_message(
                n, car_number=n, departure_station=station, **shipment_fields
            )
            for n, station in departures
        ],
    )
    queries.build_database(spark, inputs.path, str(folder / "books"))
    return folder / "books"


@pytest.fixture
def books(spark, built_dir, output_dir):
    """Return the first two arguments of every job: the Spark session and the path to a per-test database copy."""
    return spark, shutil.copytree(built_dir, output_dir)


def test_upsert_preserves_keys_overwrites_with_null_and_applies_default(
    books, warehouse, configure
):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    original_row = book_queries.train_makeup(*books).filter("car_number = 1").first()
    updated_car = book_queries.save_car(*books, 1, 3, date(2020, 1, 1)).first()
    assert (updated_car.car_id, updated_car.car_type, updated_car.date_entry) == (
        original_row.car_id,
        3,
        date(2020, 1, 1),
    )
    assert collect_sorted_rows(book_queries.save_car(*books, 1)) == [
        (original_row.car_id, 1, 1, updated_car.passport_id, None)
    ]
    updated_train_df = book_queries.save_train(
        *books, "T1", arrival_station=HALT, arrival_date=EVENING
    )
    assert collect_sorted_rows(updated_train_df) == [
        (original_row.train_id, "T1", None, None, HALT, EVENING)
    ]
    assert warehouse.read("passports").count() == 2


def test_shipment_overview_reflects_coupling_changes(books):
    def get_carrier():
        return collect_sorted_rows(
            book_queries.shipment_overview(*books, 10),
            "train_number",
            "car_number",
            "couplings",
        )

    book_queries.save_train(*books, "T2")
    coupling = book_queries.couple_car(*books, "T2", 1, NOON, shipment_id=10).first()
    assert get_carrier() == [("T2", 1, 3)]
    book_queries.couple_car(*books, "T2", 2, NOON)
    assert get_carrier() == [("T2", 1, 3)]
    unloaded_df = book_queries.couple_car(*books, "T2", 1, NOON, EVENING).filter(
        "car_number = 1"
    )
    assert collect_sorted_rows(
        unloaded_df, "coupling_id", "detach_date", "shipment_id"
    ) == [(coupling.coupling_id, EVENING, None)]
    assert get_carrier() == [("T1", 2, 2)]
    assert book_queries.audit(*books).isEmpty()


@pytest.mark.parametrize(
    ("job", "arguments", "complaint"),
    [
        (book_queries.save_car, (3, 9), "car_types"),
        (book_queries.save_train, ("T2", 99999), "stations"),
        (book_queries.couple_car, ("T9", 1, NOON), "unknown_train"),
        (book_queries.couple_car, ("T1", 9, NOON), "unknown_car"),
        (book_queries.couple_car, ("T1", 1, EVENING, NOON), "detached_too_early"),
        (book_queries.couple_car, ("T1", 1, NOON, None, 99), "shipments"),
        (book_queries.grant_discount, (1, Decimal(5)), "duplicate"),
        (book_queries.grant_discount, (100, Decimal(5)), "missing_parent"),
        (book_queries.delete_cars, ([1],), "couplings still refers"),
        (book_queries.delete_stations, ([UNUSED, HALT],), "routes still refers"),
        (
            book_queries.delete_stations,
            ([UNUSED, TERMINUS], True),
            "trains still refers",
        ),
    ],
)
def test_constraint_violation_leaves_warehouse_unchanged(
    books, warehouse, job, arguments, complaint
):
    with pytest.raises(IntegrityError, match=complaint):
        job(*books, *arguments)
    assert warehouse.current().number == 1


def test_grant_discount_assigns_next_key_and_applies_to_shipments(
    books, stop_before_publishing
):
    stop_before_publishing()
    with pytest.raises(InterruptedError):
        book_queries.grant_discount(*books, 2, Decimal(1))
    assert collect_sorted_rows(
        book_queries.grant_discount(*books, 2, Decimal("2.5"))
    ) == [(8, 2, Decimal("2.5"))]
    assert collect_sorted_rows(
        book_queries.shipment_overview(*books), "sender_name", "discount"
    ) == [("Mine", Decimal("2.5"))]


def test_bulk_car_upsert_and_delete_include_passports(spark, books, warehouse):
    cars_df = spark.range(100, 1100).selectExpr(
        "id AS car_number", "int(NULL) AS car_type", "date(NULL) AS date_entry"
    )
    with pytest.raises(IntegrityError, match="duplicate"):
        procedures.upsert_cars(warehouse, cars_df.union(cars_df))
    procedures.upsert_cars(warehouse, cars_df)
    assert collect_sorted_rows(book_queries.delete_cars(*books, [100, 100, 5])) == [
        ("cars", 1001),
        ("passports", 1001),
    ]
    procedures.delete_cars(warehouse, cars_df)
    assert collect_sorted_rows(warehouse.read("passports")) == collect_sorted_rows(
        warehouse.version(1).read("passports")
    )


def test_delete_stations_removes_stops_only_with_cascade(books):
    assert collect_sorted_rows(book_queries.delete_stations(*books, [UNUSED])) == [
        ("routes", 2),
        ("stations", 3),
    ]
    assert collect_sorted_rows(
        book_queries.delete_stations(*books, [HALT], cascade=True)
    ) == [("routes", 1), ("stations", 2)]
    assert collect_sorted_rows(
        book_queries.itineraries(*books, 10), "stop_no", "station_code"
    ) == [(2, ABROAD)]


def test_decommission_preserves_other_railways_and_stations_referenced_by_trains(
    spark, books, output_dir
):
    assert collect_sorted_rows(
        queries.wind_down_railway(spark, "unused", output_dir).drop("railway")
    ) == [
        (TERMINUS, 0, 1, "refused"),
        (HALT, 1, 0, "deleted"),
        (UNUSED, 0, 0, "deleted"),
        (ABROAD, 1, 0, "kept"),
    ]
    assert collect_sorted_rows(
        book_queries.station_usage(*books, railway=13), "station_code"
    ) == [(TERMINUS,)]
    assert book_queries.audit(*books).isEmpty()


def test_audit_reports_missing_parent_and_missing_table_raises(books, warehouse):
    with warehouse.change() as transaction:
        transaction.replace(
            "stations",
            transaction.read("stations").filter(f"station_code != {TERMINUS}"),
        )
    assert collect_sorted_rows(book_queries.audit(*books)) == [
        ("stations(station_code)", str(TERMINUS), "missing_parent")
    ]
    with warehouse.change() as transaction:
        transaction.drop("clients")
    with pytest.raises(LookupError, match="clients"):
        book_queries.save_train(*books, "T2")
