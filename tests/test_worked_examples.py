"""Test jobs against hand-calculated results on small datasets that cover boundary conditions."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from marketloom.entry_points import entry_points
from tests.comparison import sorted_rows
from tests.tables import buyer, item, order, review, write_tables


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name: str, **tables) -> list[tuple]:
        return sorted_rows(
            entry_points()[job_name](spark, write_tables(tmp_path, **tables))
        )

    return run_job


def make_purchase_tables(*rows: tuple) -> dict[str, list[dict]]:
    """Build tables of delivered single-item orders from (customer, purchase time, price) tuples."""
    return {
        "orders": [
            order(str(n), purchased_at) for n, (_, purchased_at, _) in enumerate(rows)
        ],
        "order_items": [item(str(n), price) for n, (*_, price) in enumerate(rows)],
        "customers": [buyer(str(n), customer) for n, (customer, *_) in enumerate(rows)],
    }


def point(prefix: int, latitude: float) -> dict:
    return {
        "geolocation_zip_code_prefix": prefix,
        "geolocation_lat": latitude,
        "geolocation_lng": 0.0,
    }


def test_referential_audit(run):
    assert run(
        "referential_audit",
        orders=[order("A"), order("B")],
        customers=[
            {**buyer("A", "u"), "customer_zip_code_prefix": 1},
            buyer("unused", "v"),
        ],
        order_items=[item("A", 1), item("a", 1), item("a", 1)],
        sellers=[{"seller_id": "s", "seller_zip_code_prefix": 2}],
        geolocation=[point(1, 0), point(1, 0)],
    ) == [
        ("customers", "geolocation", 2, 1, 0, 0),
        ("order_items", "orders", 3, 0, 2, 1),
        ("order_items", "products", 3, 0, 3, 1),
        ("order_items", "sellers", 3, 0, 0, 0),
        ("orders", "customers", 2, 0, 1, 1),
        ("payments", "orders", 0, 0, 0, 0),
        ("products", "category_translation", 0, 0, 0, 0),
        ("reviews", "orders", 0, 0, 0, 0),
        ("sellers", "geolocation", 1, 0, 1, 1),
    ]


def test_order_timeline_audit(run):
    day = "2018-01-10"
    orders = [
        order(
            "instant",
            day,
            day,
            day,
            order_approved_at=day,
            order_delivered_carrier_date=day,
        ),
        order(
            "early",
            day,
            "2018-01-09 23:59:59",
            day,
            "Delivered",
            order_delivered_carrier_date="2018-01-11",
        ),
        order("blank", None),
        order("open", day, None, day, "shipped"),
    ]
    assert run("order_timeline_audit", orders=orders) == [
        ("blank", "delivered_without_time", "delivered", None),
        ("blank", "no_estimate", "delivered", None),
        ("blank", "no_purchase_time", "delivered", None),
        ("early", "delivered_before_carrier", "Delivered", 86_401),
        ("early", "delivered_before_purchase", "Delivered", 1),
        ("early", "time_without_delivered", "Delivered", None),
    ]


def test_payment_reconciliation(run):
    payments = [("even", "6"), ("even", "6"), ("short", "4.99"), ("stray", "3")]
    assert run(
        "payment_reconciliation",
        orders=[order("short")],
        order_items=[
            *[{**item("even", 5), "freight_value": Decimal(1)}] * 2,
            item("short", 5),
            item("free", None),
        ],
        payments=[
            {"order_id": order_id, "payment_value": Decimal(value)}
            for order_id, value in payments
        ],
    ) == [
        ("free", None, 0, 0, 0, "no_payment"),
        ("short", "delivered", 5, Decimal("4.99"), Decimal("-0.01"), "underpaid"),
        ("stray", None, 0, 3, 3, "no_items"),
    ]


def test_revenue_reconciliation(run):
    assert run(
        "revenue_reconciliation",
        orders=[
            order("in", "2018-08-31 23:59:59"),
            order("out", "2018-09-01"),
            order("no", status="canceled"),
        ],
        order_items=[
            item("in", 1),
            item("out", 20, product="gone"),
            item("out", 300, seller="gone"),
            item("no", 4000),
        ],
        customers=[buyer("out", "u")],
        products=[{"product_id": "p"}],
        sellers=[{"seller_id": "s"}],
    ) == [
        ("categories", 2, 1, 301, 20),
        ("customers", 2, 1, 320, 1),
        ("monthly", 3, 0, 321, 0),
        ("monthly_chart", 1, 2, 1, 320),
        ("sellers", 2, 1, 21, 300),
    ]


def test_at_risk_shipments(run):
    def make_shipped_order(order_id: str, estimated: str) -> dict:
        return order(
            order_id,
            "2018-02-10",
            None,
            estimated,
            "shipped",
            order_delivered_carrier_date="2018-02-05",
        )

    # Historical transit times range from 1 to 10 days, so the slow-transit threshold is 9 days.
    past = [
        order(
            f"{n}",
            None,
            f"2018-01-{n + 1:02}",
            order_delivered_carrier_date="2018-01-01",
        )
        for n in range(1, 11)
    ]
    estimates = {
        "a": "2018-02-09",
        "b": "2018-02-09 00:00:01",
        "c": "2018-02-13",
        "d": "2018-02-13 00:00:01",
    }
    orders = past + [make_shipped_order(*pair) for pair in estimates.items()]
    customers = [
        buyer(row["order_id"], "u", None if row["order_id"] == "b" else "X")
        for row in orders
    ]
    expected_by = datetime(2018, 2, 14)
    assert run("at_risk_shipments", orders=orders, customers=customers) == [
        ("a", "X", expected_by, "overdue"),
        ("b", None, None, "unknown"),
        ("c", "X", expected_by, "at_risk"),
        ("d", "X", expected_by, "on_track"),
    ]


def test_open_order_backlog(run):
    orders = [
        order("slow", "2018-01-01 23:00:00", "2018-01-04 00:00:01", "2018-01-02"),
        order("same day", "2018-01-01", "2018-01-01 20:00:00"),
        order("open", "2018-01-04", status="shipped"),
        order("ignored", "2018-01-09", status="canceled"),
    ]
    counts = [(2, 1, 0), (0, 1, 0), (0, 1, 1), (1, 1, 0)]
    assert run("open_order_backlog", orders=orders) == [
        (date(2018, 1, n), *row) for n, row in enumerate(counts, 1)
    ]


def test_delivery_by_distance(run):
    def make_item(seller: str, freight: int) -> dict:
        return {**item("A", 1, seller=seller), "freight_value": Decimal(freight)}

    assert run(
        "delivery_by_distance",
        orders=[order("A", "2018-01-01", "2018-01-03 23:59:59")],
        customers=[{**buyer("A", "u"), "customer_zip_code_prefix": 1}],
        order_items=[
            make_item("2", 4),
            make_item("2", 4),
            make_item("3", 5),
            make_item("unknown", 6),
        ],
        sellers=[
            {"seller_id": str(prefix), "seller_zip_code_prefix": prefix}
            for prefix in (2, 3)
        ],
        geolocation=[
            point(1, -1),
            point(1, 1),
            point(2, math.degrees(99 / 6371)),
            point(3, math.degrees(101 / 6371)),
        ],
    ) == [
        (-1, 1, None, 2, 6),
        (0, 1, pytest.approx(99), 2, 8),
        (100, 1, pytest.approx(101), 2, 5),
    ]


def test_seller_scorecard(run):
    def make_item(
        order_id: str, price: int, shipping_limit: str, seller: str = "s"
    ) -> dict:
        return {
            **item(order_id, price, seller=seller),
            "shipping_limit_date": shipping_limit,
        }

    carrier_handover = {"order_delivered_carrier_date": "2018-01-05"}
    assert run(
        "seller_scorecard",
        orders=[
            order("A", None, "2018-01-10 23:59:59", "2018-01-10", **carrier_handover),
            order("B", None, "2018-01-11", "2018-01-10", **carrier_handover),
        ],
        order_items=[
            make_item("A", 1, "2018-01-04"),
            make_item("A", 2, "2018-01-06"),
            make_item("B", 3, "2018-01-05"),
        ]
        + [make_item("B", 6, None, "t"), make_item("A", 5, None, "u")],
        reviews=[
            review("A", 5, "2018-01-20"),
            review("A", 2, "2018-01-21", "later"),
            review("B", 5),
        ],
        sellers=[{"seller_id": seller_id, "seller_state": "X"} for seller_id in "stu"],
    ) == [
        ("s", "X", 2, 6, 1, 1, 1, 3, 1),
        ("t", "X", 1, 6, 1, 0, 0, 5, 1),
        ("u", "X", 1, 5, 0, 0, 1, 2, 3),
    ]


def test_seller_track_record(run):
    orders = [
        order("new", "2018-04-01", status="shipped"),
        order("too old", None, "2017-12-31 23:59:59", "2017-12-01"),
        order("90 days ago, late", None, "2018-01-01", "2017-12-31"),
        order("a second ago, punctual", None, "2018-03-31 23:59:59", "2018-03-31"),
        order("too new", None, "2018-04-01", "2018-03-01"),
    ]
    items = [item(row["order_id"], 1) for row in orders] * 2
    assert run("seller_track_record", orders=orders, order_items=items) == [
        ("new", "s", 2, 1, 0.5)
    ]


def test_cohort_retention(run):
    rows = [
        ("u", "2018-01-31 23:59:59", 1),
        ("v", "2018-01-01", 2),
        ("u", "2018-03-01", 4),
        ("w", "2018-02-01", 8),
    ]
    assert run("cohort_retention", **make_purchase_tables(*rows)) == [
        ("2018-01", 0, 2, 2, 3, 100),
        ("2018-01", 1, 2, 0, 0, 0),
        ("2018-01", 2, 2, 1, 4, 50),
        ("2018-02", 0, 1, 1, 8, 100),
        ("2018-02", 1, 1, 0, 0, 0),
    ]


def test_second_order_timing(run):
    purchase_times = {
        "at once": ["2018-01-01", "2018-01-01 23:59:59"],
        "later": ["2018-01-01", "2018-01-06", "2018-01-11"],
        "never": ["2018-01-01"],
        "seen for two days": ["2018-01-09"],
    }
    tables = make_purchase_tables(
        *(
            (customer, ts, 1)
            for customer, times in purchase_times.items()
            for ts in times
        )
    )
    assert run("second_order_timing", **tables) == [
        pytest.approx((0, 4, 1, 0.25)),
        pytest.approx((5, 2, 1, 0.625)),
    ]


def test_order_status_history(run):
    changes = [
        (4, 1, "created"),
        (1, 2, None),
        (1, 2, None),
        (2, 3, None),
        (3, 4, "shipped"),
        (5, 4, "created"),
    ]
    day = {n: datetime(2018, 9, n) for n in range(1, 5)}
    updates = [
        {
            **order("A", status=status),
            "update_id": update_id,
            "updated_at": day[n],
            "exported_at": day[4],
        }
        for update_id, n, status in changes
    ]
    assert run("order_status_history", order_updates=updates) == [
        ("A", 1, "created", day[1], day[2], False, 1),
        ("A", 2, None, day[2], day[4], False, 2),
        ("A", 3, "shipped", day[4], day[4], False, 1),
        ("A", 4, "created", day[4], None, True, 1),
    ]


def test_revenue_dashboard(run):
    rows = run(
        "revenue_dashboard",
        orders=[order("A"), order("B")],
        customers=[buyer("A", "u"), buyer("B", "u")],
        order_items=[
            item("A", 1, "tea"),
            item("A", 2, "bare"),
            item("B", 4, "tea"),
            item("B", 8, "no such product"),
        ],
        products=[
            {"product_id": "tea", "product_category_name": "chá"},
            {"product_id": "bare"},
        ],
    )
    assert rows == [
        row
        for level, month in ((0, "2018-01"), (2, "2018-01"), (4, None), (6, None))
        for row in (
            (level, month, None, "chá", 2, 1, 5),
            (level, month, None, "unknown", 1, 1, 2),
            (level + 1, month, None, None, 2, 1, 7),
        )
    ]


def test_revenue_bridge(run):
    orders = [
        order("A", "2018-01-05"),
        order("B", "2018-03-05"),
        order("C", "2018-03-06"),
    ]
    items = [item("A", 10), item("B", 12), item("C", 12), item("C", 12)]
    assert run("revenue_bridge", orders=orders, order_items=items) == [
        ("2018-01", 1, 1, 10, None, None, None, None),
        ("2018-03", 2, 3, 36, 26, 10, 10, 6),
    ]


def test_seller_churn(run):
    orders = [order(month, f"2018-{month}-15") for month in ("01", "02", "03")]
    items = [
        item("01", 7, seller="pauses"),
        item("03", 1, seller="pauses"),
        item("01", 1),
        item("02", 9),
    ]
    assert run("seller_churn", orders=orders, order_items=items) == [
        ("2018-01", 2, 2, 0, 1, 7),
        ("2018-02", 1, 0, 0, 1, 9),
        ("2018-03", 1, 0, 1, None, None),
    ]


def test_campaign_results(run):
    assignments = [
        ("u", "offer", 2),
        ("u", "control", 3),
        ("v", "offer", 2),
        ("w", "Offer", 1),
        ("w", "control", 2),
    ]
    assignments += [("x", "control", 2), ("y", "offer", None)]
    contacts = [
        {
            "contact_id": n,
            "campaign": "c",
            "customer_unique_id": uid,
            "arm": arm,
            "sent_at": d and datetime(2018, 4, d),
        }
        for n, (uid, arm, d) in enumerate(assignments)
    ]
    assert run(
        "campaign_results",
        campaign_contacts=[
            *contacts,
            *contacts,
            contacts[0] | {"contact_id": 9, "campaign": "without control"},
        ],
        **make_purchase_tables(
            ("u", "2018-04-02", 10),
            ("u", "2018-05-31 23:59:59", 20),
            ("v", "2018-04-01 23:59:59", 99),
            ("v", "2018-06-01", 99),
            ("w", "2018-04-10", None),
            ("y", "2018-04-10", 99),
        ),
    ) == [
        ("c", 2, 2, 1, 1, 15, 0, 15, 15),
        ("without control", 1, 0, 1, 0, 30, None, None, None),
    ]
