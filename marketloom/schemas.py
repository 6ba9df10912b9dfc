"""Schemas for the nine extract tables, the two feeds and the eight cleaned tables."""

from __future__ import annotations

from collections.abc import Mapping

MONEY_TYPE = "decimal(18,2)"
TIMESTAMP_TYPE = "timestamp_ntz"

ORDER_TIMESTAMP_COLS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
ITEM_TIMESTAMP_COLS = ("shipping_limit_date",)
REVIEW_TIMESTAMP_COLS = ("review_creation_date", "review_answer_timestamp")

# Maps misspelled source column names to their corrected names.
PRODUCT_RENAMES = {
    "product_name_lenght": "product_name_length",
    "product_description_lenght": "product_description_length",
}

# Table schemas as exported by the source system. Timestamps arrive as strings.
EXTRACT_SCHEMAS: dict[str, dict[str, str]] = {
    "orders": {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        **dict.fromkeys(ORDER_TIMESTAMP_COLS, "string"),
    },
    "order_items": {
        "order_id": "string",
        "order_item_id": "int",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": "string",
        "price": MONEY_TYPE,
        "freight_value": MONEY_TYPE,
    },
    "customers": {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "bigint",
        "customer_city": "string",
        "customer_state": "string",
    },
    "payments": {
        "order_id": "string",
        "payment_sequential": "int",
        "payment_type": "string",
        "payment_installments": "int",
        "payment_value": MONEY_TYPE,
    },
    "reviews": {
        "review_id": "string",
        "order_id": "string",
        "review_score": "int",
        "review_comment_title": "string",
        "review_comment_message": "string",
        **dict.fromkeys(REVIEW_TIMESTAMP_COLS, "string"),
    },
    "products": {
        "product_id": "string",
        "product_category_name": "string",
        "product_name_lenght": "int",
        "product_description_lenght": "int",
        "product_photos_qty": "int",
        "product_weight_g": "int",
        "product_length_cm": "int",
        "product_height_cm": "int",
        "product_width_cm": "int",
    },
    "sellers": {
        "seller_id": "string",
        "seller_zip_code_prefix": "bigint",
        "seller_city": "string",
        "seller_state": "string",
    },
    "geolocation": {
        "geolocation_zip_code_prefix": "bigint",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
        "geolocation_city": "string",
        "geolocation_state": "string",
    },
    "category_translation": {
        "product_category_name": "string",
        "product_category_name_english": "string",
    },
}

# Incremental feeds after the initial extract: a full order row for each change, and files of new reviews.
FEED_SCHEMAS: dict[str, dict[str, str]] = {
    "order_updates": {
        "update_id": "bigint",
        **EXTRACT_SCHEMAS["orders"],
        "updated_at": TIMESTAMP_TYPE,
        "exported_at": TIMESTAMP_TYPE,
    },
    "review_files": {"file_name": "string", "csv_text": "string"},
}

# One row per campaign offer sent to a customer (treatment) or withheld from them (holdout).
CAMPAIGN_CONTACTS_SCHEMA = {
    "contact_id": "bigint",
    "campaign": "string",
    "customer_unique_id": "string",
    "arm": "string",
    "sent_at": TIMESTAMP_TYPE,
}

RAW_SCHEMAS = {
    **EXTRACT_SCHEMAS,
    **FEED_SCHEMAS,
    "campaign_contacts": CAMPAIGN_CONTACTS_SCHEMA,
}

CLEAN_SCHEMAS: dict[str, dict[str, str]] = {
    "customers": EXTRACT_SCHEMAS["customers"],
    "sellers": EXTRACT_SCHEMAS["sellers"],
    "payments": EXTRACT_SCHEMAS["payments"],
    "orders": {
        **EXTRACT_SCHEMAS["orders"],
        **dict.fromkeys(ORDER_TIMESTAMP_COLS, TIMESTAMP_TYPE),
        "delivery_days": "bigint",
        "delay_days": "bigint",
    },
    "order_items": {
        **EXTRACT_SCHEMAS["order_items"],
        **dict.fromkeys(ITEM_TIMESTAMP_COLS, TIMESTAMP_TYPE),
    },
    "reviews": {
        **EXTRACT_SCHEMAS["reviews"],
        **dict.fromkeys(REVIEW_TIMESTAMP_COLS, TIMESTAMP_TYPE),
    },
    "products": {
        **{
            PRODUCT_RENAMES.get(name, name): dtype
            for name, dtype in EXTRACT_SCHEMAS["products"].items()
        },
        "product_category_name_english": "string",
    },
    "geolocation": {
        "geolocation_zip_code_prefix": "bigint",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
    },
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
