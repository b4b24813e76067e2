"""Declared schemas of the marketplace tables, in their export column order."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


L, I, S, T, B = LongType(), IntegerType(), StringType(), TimestampType(), BooleanType()
PRICE = DecimalType(12, 2)

MEMBERS = _schema(
    ("id", L, False), ("email", S, False), ("full_name", S, False), ("address", S, False),
    ("password_hash", S, False), ("created_at", T, False),
    ("cart", ArrayType(I), True), ("purchases", ArrayType(I), True),
)
ACCOUNT_BALANCE = _schema(("user_id", L, False), ("balance_cents", L, False))
BALANCE_TX = _schema(
    ("id", L, False), ("user_id", L, False), ("amount_cents", L, False),
    ("created_at", T, False), ("note", S, True),
)
PRODUCTS = _schema(("id", L, False), ("name", S, False), ("price", PRICE, False), ("available", B, True))
ORDER_HEADERS = _schema(
    ("id", L, False), ("buyer_id", L, True), ("created_at", T, False),
    ("total_cents", L, False), ("fulfilled", B, False),
)
ORDER_ITEMS = _schema(
    ("id", L, False), ("order_id", L, False), ("product_id", L, False), ("seller_id", L, True),
    ("quantity", I, False), ("unit_price_cents", L, False), ("fulfilled_at", T, True),
)
INVENTORY = _schema(("user_id", L, False), ("product_id", L, False), ("quantity", I, False))
PRODUCT_REVIEW = _schema(
    ("id", L, False), ("user_id", L, False), ("product_id", L, False), ("rating", I, False),
    ("body", S, True), ("created_at", T, False), ("updated_at", T, False),
)
SELLER_REVIEW = _schema(
    ("id", L, False), ("user_id", L, False), ("seller_id", L, False), ("rating", I, False),
    ("body", S, True), ("created_at", T, False), ("updated_at", T, False),
)
REVIEW_VOTES = _schema(
    ("user_id", L, False), ("review_id", L, False), ("subject", S, False),
    ("vote_value", I, False), ("created_at", T, False),
)
CART_LINES = _schema(
    ("id", L, False), ("cart_id", L, False), ("user_id", L, False), ("product_id", L, False),
    ("quantity", I, False), ("added_at", T, False),
)
REQUESTS = _schema(
    ("seq", L, False), ("ts", T, False), ("user_id", L, True), ("action", S, False),
    ("op", S, True), ("product_id", L, True), ("seller_id", L, True), ("order_id", L, True),
    ("line_item_id", L, True), ("review_id", L, True), ("quantity", I, True), ("vote", I, True),
    ("amount", S, True), ("rating", S, True), ("body", S, True), ("email", S, True),
    ("full_name", S, True), ("address", S, True), ("name", S, True), ("price", PRICE, True),
    ("available", B, True),
)

SCHEMAS: dict[str, StructType] = {
    "members": MEMBERS,
    "account_balance": ACCOUNT_BALANCE,
    "balance_tx": BALANCE_TX,
    "products": PRODUCTS,
    "order_headers": ORDER_HEADERS,
    "order_items": ORDER_ITEMS,
    "inventory": INVENTORY,
    "product_review": PRODUCT_REVIEW,
    "seller_review": SELLER_REVIEW,
    "review_votes": REVIEW_VOTES,
    "cart_lines": CART_LINES,
    "requests": REQUESTS,
}
