"""A small marketplace dataset full of edge cases: nulls, ties, duplicates, orphan keys and boundary timestamps.

All data is synthetic, including the deliberately malformed text.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from marketloom.schemas import EXTRACT_SCHEMAS, ORDER_TIMESTAMP_COLS

COMMENTS = (
    "",
    "N/A",
    " NA",
    "none",
    " ",
    '"',
    '""',
    '"quoted" start, and "end"',
    "two\nlines",
    "two\r\nlines\r\n",
    "lone\rreturn",
    "blank\n\nline",
    "back\\slash\\",
    '\\"',
    "#hash",
    "\ttabs\t",
    "çà et là 😞",
)
INVALID_TIMES = (
    "",
    "soon",
    "2018-02-30",
    "2018-3-5",
    "2018-03-05T10:00:00",
    "2018-03-05 24:00:00",
    " 2018-03-05",
)

_NUM_ORDERS = 160
_STATUSES = ("delivered",) * 12 + (
    "shipped",
    "shipped",
    "created",
    "canceled",
    "Delivered",
    " delivered",
)
_STATES = ("AA", "AA", "AA", "BB", "aa", " AA", "ÇÇ", *"CDEFGHIJ")
_CATEGORIES = ("toys", "Toys", "café", "café", "Ａ", "😀", *"abcdefgh")
_PRICES = ("0", "0.05", "0.25", "1.15", "10", "10", "10.50", "19.99", "250")
# Dates around the report cutoffs, plus two DST transitions in the session time zone.
_DAYS = (
    "2016-12-31",
    "2017-01-01",
    "2017-04-18",
    "2017-10-15",
    "2018-01-13",
    "2018-02-18",
    "2018-03-01",
    "2018-09-01",
)
_GAPS_SECONDS = (-86400, -1, 0, 0, 1, 86399, 86400, 7 * 86400, 8 * 86400 - 1, 8 * 86400)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all raw tables and feeds."""
    generator = _RandomDataGenerator(seed)
    return {
        "orders": [generator.order(f"o{i}") for i in range(_NUM_ORDERS)],
        "order_items": generator.with_copies(
            [generator.item(i) for i in range(3 * _NUM_ORDERS)]
        ),
        "customers": [generator.customer(f"c{i}") for i in range(_NUM_ORDERS)],
        "payments": generator.with_copies(
            [generator.payment(i) for i in range(_NUM_ORDERS)]
        ),
        "reviews": generator.with_copies(
            [generator.review(i) for i in range(2 * _NUM_ORDERS)]
        ),
        "products": [generator.product(f"p{i}") for i in range(30)],
        "sellers": [
            {"seller_id": f"s{i}", **generator.address("seller")} for i in range(14)
        ],
        "geolocation": generator.with_copies([generator.point() for _ in range(30)]),
        "category_translation": [
            {"product_category_name": name, "product_category_name_english": english}
            for name, english in {
                "a": "alpha",
                "b": "alpha",
                "c": None,
                "café": "coffee",
                "z": "unused",
            }.items()
        ],
        "order_updates": generator.with_copies(
            [generator.update(i) for i in range(_NUM_ORDERS)]
        ),
        "review_files": [generator.review_file(i) for i in range(8)],
        "campaign_contacts": generator.with_copies(
            [generator.contact(i) for i in range(4 * _NUM_ORDERS)]
        ),
    }


class _RandomDataGenerator(Random):
    def pick(self, values: Sequence):
        return None if self.random() < 0.1 else self.choice(values)

    def key(self, prefix: str, num_keys: int) -> str:
        return f"{prefix}{self.randrange(num_keys + num_keys // 10 + 1)}"

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return self.sample(rows + rows[::7], len(rows) + len(rows[::7]))

    def money(self) -> Decimal | None:
        return self.pick([*map(Decimal, _PRICES)])

    def time_near(self, day: str) -> str | None:
        timestamps = [
            str(datetime.fromisoformat(day) + timedelta(seconds=offset))
            for offset in _GAPS_SECONDS
        ]
        return self.pick([day, *timestamps])

    def address(self, prefix: str) -> dict:
        return {
            f"{prefix}_zip_code_prefix": self.pick(range(12)),
            f"{prefix}_city": self.pick(("São Brás", "sao bras", "SÃO  BRÁS ", "Vila")),
            f"{prefix}_state": self.pick(_STATES),
        }

    def order(self, order_id: str) -> dict:
        day = self.choice(_DAYS)
        timestamps = {name: self.time_near(day) for name in ORDER_TIMESTAMP_COLS}
        status = self.pick(_STATUSES)
        return {
            "order_id": order_id,
            "customer_id": self.key("c", _NUM_ORDERS),
            "order_status": status,
            **timestamps,
        }

    def customer(self, customer_id: str) -> dict:
        return {
            "customer_id": customer_id,
            "customer_unique_id": self.key("u", _NUM_ORDERS),
            **self.address("customer"),
        }

    def item(self, index: int) -> dict:
        return {
            "order_id": self.key("o", _NUM_ORDERS),
            "order_item_id": index,
            "product_id": self.key("p", 30),
            "seller_id": self.key("s", 14),
            "shipping_limit_date": self.time_near(self.choice(_DAYS)),
            "price": self.money(),
            "freight_value": self.money(),
        }

    def payment(self, index: int) -> dict:
        return {
            "order_id": self.key("o", _NUM_ORDERS),
            "payment_sequential": index,
            "payment_type": self.pick(("card", "Card", "voucher")),
            "payment_installments": self.pick(range(4)),
            "payment_value": self.money(),
        }

    def review(self, index: int) -> dict:
        return {
            "review_id": f"r{index}",
            "order_id": f"o{index * index % (_NUM_ORDERS + 13)}",
            "review_score": self.pick(range(1, 6)),
            "review_comment_title": self.pick(COMMENTS),
            "review_comment_message": self.pick(COMMENTS),
            "review_creation_date": self.time_near("2017-10-15"),
            "review_answer_timestamp": self.pick(
                ("2017-10-15", "2017-10-15 00:00:00", "2017-10-15 00:30:00")
            ),
        }

    def product(self, product_id: str) -> dict:
        weight = self.pick((0, 100, 5000))
        return {
            "product_id": product_id,
            "product_category_name": self.pick(_CATEGORIES),
            "product_weight_g": weight,
        }

    def point(self) -> dict:
        return {
            **self.address("geolocation"),
            "geolocation_lat": self.pick((-20.0, -20.5, -23.0, 20.0, float("nan"))),
            "geolocation_lng": self.pick((-45.0, -45.5, -50.0)),
        }

    def update(self, index: int) -> dict:
        updated_at = datetime(2018, 9, 2) + timedelta(hours=12 * self.randrange(5))
        exported_at = updated_at + timedelta(
            seconds=self.choice((0, 86400, 86401, 5 * 86400))
        )
        invalid_fields = (
            {self.choice(ORDER_TIMESTAMP_COLS): self.choice(INVALID_TIMES)}
            if index % 6 == 0
            else {}
        )
        row = self.order(f"o{self.randrange(_NUM_ORDERS - 40, _NUM_ORDERS + 10)}")
        return {
            "update_id": index,
            **row,
            **invalid_fields,
            "updated_at": updated_at,
            "exported_at": exported_at,
        }

    def contact(self, index: int) -> dict:
        sent_at = datetime.fromisoformat(self.choice(_DAYS)) - timedelta(
            days=self.choice((0, 60))
        )
        return {
            "contact_id": index,
            "campaign": (
                self.choice(("spring", "Spring", "autumn"))
                if index > 2
                else f"trial {index}"
            ),
            "customer_unique_id": self.key("u", _NUM_ORDERS),
            "arm": self.pick(
                ("offer", "offer", "control", "control", "Offer", " control")
            ),
            "sent_at": self.pick([sent_at]),
        }

    def review_file(self, index: int) -> dict:
        file_buffer = io.StringIO()
        csv.writer(file_buffer).writerow(EXTRACT_SCHEMAS["reviews"])
        for _ in range(5 * index):
            row_buffer = io.StringIO()
            quoting = self.choice((csv.QUOTE_ALL, csv.QUOTE_MINIMAL))
            csv.writer(row_buffer, quoting=quoting).writerow(self.review_fields())
            file_buffer.write(
                row_buffer.getvalue().removesuffix("\r\n")
                + self.choice(("\n", "\r\n", "\n\n"))
            )
        return {"file_name": f"reviews {index}.csv", "csv_text": file_buffer.getvalue()}

    def review_fields(self) -> list:
        fields = list(self.review(self.randrange(3 * _NUM_ORDERS)).values())
        malformed_rows = [
            fields[:-1],
            [*fields, ""],
            ["NULL", *fields[1:]],
            [*fields[:2], self.choice(("4.0", "4.5", "6", "good", "NA")), *fields[3:]],
            [*fields[:-1], self.choice(INVALID_TIMES)],
        ]
        return self.choice(malformed_rows) if self.random() < 0.3 else fields
