"""Schemas for the marketplace sources, as ordered mappings from column name to Spark type."""

from collections.abc import Mapping

Columns = Mapping[str, str]

ORDER_ITEMS = {
    "order_item_id": "bigint",
    "order_id": "bigint",
    "product_id": "string",
    "quantity": "int",
    "unit_price": "double",
    "unit_price_after_discount": "double",
    "line_total": "double",
    "discount_percent": "double",
    "commission_amount": "double",
    "maintenance_amount": "double",
    "shipping_fee_item": "double",
    "estimated_delivery_start": "string",
    "estimated_delivery_end": "string",
    "item_status": "string",
    "is_campaign": "boolean",
    "product_campaign_id": "bigint",
    "customer_id": "string",
    "order_date": "string",
}

CUSTOMERS = {
    "customer_id": "string",
    "full_name": "string",
    "city": "string",
    "province": "string",
    "dob": "string",
    "registration_date": "string",
}

PRODUCTS = {
    "product_id": "string",
    "product_name": "string",
    "category": "string",
    "seller_id": "string",
    "created_at": "string",
}

SELLERS = {
    "seller_id": "string",
    "shop_name": "string",
    "seller_type": "string",
    "email": "string",
    "contact_phone": "string",
    "province": "string",
    "city": "string",
    "join_date": "string",
    "status": "string",
    "fbs_standard": "string",
    "use_logistics": "int",
    "warehouse": "int",
}

ORDER_HEADERS = {
    "order_id": "bigint",
    "customer_id": "string",
    "order_date": "string",
    "payment_method": "string",
    "amount_paid": "double",
}

CAMPAIGNS = {
    "campaign_id": "bigint",
    "campaign_name": "string",
    "campaign_type": "string",
    "start_date": "string",
    "end_date": "string",
}

PRODUCT_CAMPAIGNS = {
    "product_campaign_id": "bigint",
    "product_id": "string",
    "campaign_id": "bigint",
    "discount_percent": "double",
}

BY_ENTITY = {
    "order_items": ORDER_ITEMS,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "sellers": SELLERS,
    "order_headers": ORDER_HEADERS,
    "campaigns": CAMPAIGNS,
    "product_campaigns": PRODUCT_CAMPAIGNS,
}

# Each entity's primary key is its first column.
ID_COLUMNS = {entity: next(iter(columns)) for entity, columns in BY_ENTITY.items()}

# Schemas for the topic message envelope, its JSON payload, and the resulting landing table row.
ENVELOPE = {"msg_offset": "bigint", "msg_time": "timestamp", "payload": "binary"}
ITEM_MESSAGE = ORDER_ITEMS | {"product_campaign_id": "double"}
LANDED_ITEM = {"msg_offset": "bigint"} | ITEM_MESSAGE | {"order_date": "date"}

# An archived partition record: ``append_time`` uses the broker's clock and ``msg_time`` uses the producer's.
PARTITION_RECORD = {
    "msg_partition": "bigint",
    "msg_offset": "bigint",
    "append_time": "timestamp",
} | ENVELOPE

# Order item statuses.
COMPLETED = "Completed"
CANCELLED = "Cancelled"
REFUNDED = "Refunded"


def quoted(name: str) -> str:
    """Quote a column or table identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(columns: Columns) -> str:
    """Format columns as a DDL schema string for Spark readers and parsers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )
