"""Declared schemas of the marketplace's raw extracts and of the star.

One spec per table drives everything that needs to know a table's shape:
the pipe-separated reader binds fields by position to these columns, the
type check uses the declared lengths and decimal precisions, and the
integrity checks take nullability, primary keys and foreign keys from here.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    kind: str  # string, date, bool, short, int, long, decimal, timestamp
    length: int | None = None  # maximum characters for text
    precision: int | None = None
    scale: int | None = None
    nullable: bool = False

    def spark_type(self) -> T.DataType:
        if self.kind == "string":
            return T.StringType()
        if self.kind == "date":
            return T.DateType()
        if self.kind == "bool":
            return T.BooleanType()
        if self.kind == "byte":
            return T.ByteType()
        if self.kind == "short":
            return T.ShortType()
        if self.kind == "int":
            return T.IntegerType()
        if self.kind == "long":
            return T.LongType()
        if self.kind == "decimal":
            return T.DecimalType(self.precision, self.scale)
        if self.kind == "timestamp":
            return T.TimestampType()
        raise ValueError(f"unknown column kind {self.kind}")


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    key: str | None = None
    foreign_keys: tuple[ForeignKey, ...] = field(default_factory=tuple)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def struct(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c.name, c.spark_type(), c.nullable) for c in self.columns]
        )

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def first_column(self) -> str:
        return self.columns[0].name


def _s(name, length, nullable=False):
    return Column(name, "string", length=length, nullable=nullable)


def _d(name, precision, scale, nullable=False):
    return Column(name, "decimal", precision=precision, scale=scale, nullable=nullable)


def _c(name, kind, nullable=False):
    return Column(name, kind, nullable=nullable)


INGESTED_AT = _c("ingested_at", "timestamp")

# Source tables in the order they are loaded. Lengths, precisions and
# nullability are those the order system declares for its extracts; the
# landing timestamp is added by the landing area and is never empty.
SOURCE_TABLES: dict[str, TableSpec] = {
    t.name: t
    for t in (
        TableSpec(
            "categories",
            (_s("category_id", 12), _s("category_name", 80)),
            key="category_id",
        ),
        TableSpec(
            "subcategories",
            (_s("subcategory_id", 12), _s("category_id", 12), _s("subcategory_name", 80)),
            key="subcategory_id",
            foreign_keys=(ForeignKey("category_id", "categories", "category_id"),),
        ),
        TableSpec(
            "customers",
            (
                _s("customer_id", 12),
                _s("first_name", 60),
                _s("last_name", 60),
                _s("gender", 1),
                _s("phone", 20),
                _s("email", 120),
                _c("signup_date", "date"),
                _c("is_prime", "bool"),
                _c("birth_year", "short"),
                _s("segment", 20),
                _c("updated_at", "timestamp"),
            ),
            key="customer_id",
        ),
        TableSpec(
            "addresses",
            (
                _s("address_id", 12),
                _s("customer_id", 12),
                _s("governorate", 60),
                _s("city", 80),
                _s("district", 120),
                _s("postal_code", 10),
                _c("is_default", "bool"),
            ),
            key="address_id",
            foreign_keys=(ForeignKey("customer_id", "customers", "customer_id"),),
        ),
        TableSpec(
            "sellers",
            (
                _s("seller_id", 12),
                _s("seller_name", 200),
                _s("seller_type", 30),
                _c("onboard_date", "date"),
                _d("rating", 3, 2),
            ),
            key="seller_id",
        ),
        TableSpec(
            "products",
            (
                _s("product_id", 12),
                _s("sku", 30),
                _s("product_name", 200),
                _s("brand", 80),
                _s("subcategory_id", 12),
                _s("seller_id", 12),
                _d("unit_cost_egp", 18, 2),
                _d("list_price_egp", 18, 2),
                _c("is_fragile", "bool"),
                _c("warranty_months", "short"),
            ),
            key="product_id",
            foreign_keys=(
                ForeignKey("subcategory_id", "subcategories", "subcategory_id"),
                ForeignKey("seller_id", "sellers", "seller_id"),
            ),
        ),
        TableSpec(
            "order_headers",
            (
                _s("order_id", 12),
                _c("order_date", "date"),
                _s("customer_id", 12),
                _s("ship_to_address_id", 12),
                _s("channel", 30),
                _s("payment_method", 30),
                _s("order_status", 20),
                _c("is_paid", "bool"),
                INGESTED_AT,
            ),
            key="order_id",
            foreign_keys=(
                ForeignKey("customer_id", "customers", "customer_id"),
                ForeignKey("ship_to_address_id", "addresses", "address_id"),
            ),
        ),
        TableSpec(
            "order_items",
            (
                _s("order_item_id", 12),
                _s("order_id", 12),
                _s("product_id", 12),
                _c("quantity", "int"),
                _d("unit_price_egp", 18, 2),
                _d("discount_pct", 5, 2),
                _s("line_status", 20),
                INGESTED_AT,
            ),
            key="order_item_id",
            foreign_keys=(
                ForeignKey("order_id", "order_headers", "order_id"),
                ForeignKey("product_id", "products", "product_id"),
            ),
        ),
        TableSpec(
            "order_totals",
            (
                _s("order_id", 12),
                _d("subtotal_egp", 18, 2),
                _d("shipping_fee_egp", 18, 2),
                _d("vat_rate", 5, 2),
                _d("vat_egp", 18, 2),
                _d("gross_egp", 18, 2),
            ),
            key="order_id",
            foreign_keys=(ForeignKey("order_id", "order_headers", "order_id"),),
        ),
        TableSpec(
            "payments",
            (
                _s("payment_id", 12),
                _s("order_id", 12),
                _s("payment_method", 30),
                _c("payment_date", "date", nullable=True),
                _s("payment_status", 20),
                _s("failure_reason", 200, nullable=True),
                INGESTED_AT,
            ),
            key="payment_id",
            foreign_keys=(ForeignKey("order_id", "order_headers", "order_id"),),
        ),
        TableSpec(
            "shipments",
            (
                _s("shipment_id", 12),
                _s("order_id", 12),
                _s("carrier", 50),
                _c("ship_date", "date"),
                _c("delivery_date", "date", nullable=True),
                _s("shipment_status", 30),
                INGESTED_AT,
            ),
            key="shipment_id",
            foreign_keys=(ForeignKey("order_id", "order_headers", "order_id"),),
        ),
        TableSpec(
            "item_returns",
            (
                _s("return_id", 12),
                _s("order_item_id", 12),
                _c("return_date", "date", nullable=True),
                _s("return_reason", 80),
                # Missing refunds arrive empty and are repaired to a fill value
                # after loading, so the column may be NULL in the raw table.
                _d("refund_amount_egp", 18, 2, nullable=True),
                _s("return_status", 20),
                INGESTED_AT,
            ),
            key="return_id",
            foreign_keys=(ForeignKey("order_item_id", "order_items", "order_item_id"),),
        ),
    )
}

SOURCE_TABLE_NAMES: tuple[str, ...] = tuple(SOURCE_TABLES)

# Star tables as published by the warehouse build.
STAR_TABLES: dict[str, TableSpec] = {
    t.name: t
    for t in (
        TableSpec(
            "dim_date",
            (
                _c("date_key", "int"),
                _c("date", "date"),
                _c("year", "short"),
                _c("quarter", "byte"),
                _c("month", "byte"),
                _s("month_name", 20),
                _c("day", "byte"),
                _s("day_name", 20),
            ),
            key="date_key",
        ),
        TableSpec(
            "dim_customer",
            (
                _c("customer_key", "int"),
                _s("customer_id", 12),
                _s("gender", 1),
                _s("segment", 20, nullable=True),
                _c("signup_date", "date"),
                _c("is_prime", "bool"),
                _c("birth_year", "short"),
            ),
            key="customer_key",
        ),
        TableSpec(
            "dim_seller",
            (
                _c("seller_key", "int"),
                _s("seller_id", 12),
                _s("seller_type", 30),
                _d("rating", 3, 2, nullable=True),
                _c("onboard_date", "date"),
            ),
            key="seller_key",
        ),
        TableSpec(
            "dim_geo",
            (
                _c("geo_key", "int"),
                _s("address_id", 12),
                _s("governorate", 60),
                _s("city", 80),
                _s("district", 120),
                _s("postal_code", 10),
            ),
            key="geo_key",
        ),
        TableSpec(
            "dim_product",
            (
                _c("product_key", "int"),
                _s("product_id", 12),
                _s("sku", 30),
                _s("product_name", 200),
                _s("brand", 80),
                _s("category_name", 80),
                _s("subcategory_name", 80),
                _d("list_price_egp", 18, 2),
                _d("unit_cost_egp", 18, 2),
                _c("is_fragile", "bool"),
                _c("warranty_months", "short"),
                _s("seller_id", 12),
            ),
            key="product_key",
        ),
        TableSpec(
            "fact_sales",
            (
                _c("sales_key", "long"),
                _s("order_item_id", 12),
                _s("order_id", 12),
                _c("date_key", "int"),
                _c("customer_key", "int"),
                _c("product_key", "int"),
                _c("seller_key", "int"),
                _c("geo_key", "int"),
                _s("channel", 30),
                _s("payment_method", 30),
                _s("order_status", 20, nullable=True),
                _c("quantity", "int"),
                _d("unit_price_egp", 18, 2),
                _d("discount_pct", 5, 2),
                _d("revenue_egp", 18, 2),
                _d("cost_egp", 18, 2),
                _d("gross_profit_egp", 18, 2),
            ),
            key="sales_key",
        ),
    )
}

# Business keys of the dimensions that the fact looks up.
BUSINESS_KEYS: dict[str, str] = {
    "dim_customer": "customer_id",
    "dim_seller": "seller_id",
    "dim_geo": "address_id",
    "dim_product": "product_id",
}

# Fact column -> (dimension, dimension key).
FACT_FOREIGN_KEYS: dict[str, tuple[str, str]] = {
    "date_key": ("dim_date", "date_key"),
    "customer_key": ("dim_customer", "customer_key"),
    "product_key": ("dim_product", "product_key"),
    "seller_key": ("dim_seller", "seller_key"),
    "geo_key": ("dim_geo", "geo_key"),
}
