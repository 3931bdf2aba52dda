"""Operational reports over the source tables: reconciliations of totals,
payments and refunds, payment and shipment outcomes, returns, customer
purchase summaries and cohorts, monthly trend, late arrivals and order
status transitions, plus the stored KPI summary of an analysis run.

As elsewhere, line-level data is reduced to order or customer grain before it
meets other tables, and every grouping uses built-in aggregates with partial
aggregation, so skewed groups (a few carriers or statuses hold most rows)
are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souqstar.functions.money import line_revenue, rounded_ratio
from souqstar.functions.status import canonical_status, status_is, status_is_not
from souqstar.operators.versions import current_customers, current_lines, current_orders
from souqstar.plans.sales import (
    CURRENT_VERSIONS_SQL,
    exact_count_ratio_sql,
    exact_ratio_sql,
    orders_delivered,
    product_hierarchy,
    return_rate,
    returned_line_ids,
    sales_lines,
)
from souqstar.session import scratch_path
from souqstar.sources.tables import SourceTables, replace_table


def order_totals_reconciliation(
    order_headers: DataFrame, order_items: DataFrame, order_totals: DataFrame
) -> DataFrame:
    """Current orders whose stored subtotal disagrees with the sum of their
    current lines, that lack either side, or whose stored gross is not
    subtotal + shipping + VAT."""
    orders = current_orders(order_headers).select("order_id")
    per_order = current_lines(order_items).groupBy("order_id").agg(
        F.sum(line_revenue()).cast("decimal(38,2)").alias("lines_subtotal")
    )
    totals = order_totals.select(
        "order_id",
        F.col("subtotal_egp").alias("stored_subtotal"),
        (F.col("subtotal_egp") + F.col("shipping_fee_egp") + F.col("vat_egp") == F.col("gross_egp")).alias(
            "gross_check"
        ),
    )
    joined = (
        orders.join(per_order, "order_id", "left")
        .join(totals, "order_id", "left")
        .where(F.col("lines_subtotal").isNotNull() | F.col("stored_subtotal").isNotNull())
    )
    mismatch = (
        F.col("lines_subtotal").isNull()
        | F.col("stored_subtotal").isNull()
        | (F.col("lines_subtotal") != F.col("stored_subtotal"))
        | ~F.col("gross_check")
    )
    return joined.where(mismatch).select(
        "order_id",
        "lines_subtotal",
        "stored_subtotal",
        (F.col("stored_subtotal") - F.col("lines_subtotal")).cast("decimal(38,2)").alias("difference"),
        "gross_check",
    )


def payment_outcomes(payments: DataFrame) -> DataFrame:
    """Attempts, affected orders and attempts with a failure reason per payment
    method and status (exact text). Repeated payment ids are copies and count once."""
    return (
        payments.dropDuplicates(["payment_id"])
        .groupBy("payment_method", "payment_status")
        .agg(
            F.count_distinct("payment_id").alias("attempts"),
            F.count_distinct("order_id").alias("orders"),
            F.count_if(F.col("failure_reason").isNotNull()).alias("with_reason"),
        )
    )


def shipment_lead_times(shipments: DataFrame) -> DataFrame:
    """Per carrier: shipments, delivered shipments, mean and maximum days from
    ship to delivery (over deliveries not before the ship date) and the number
    of deliveries dated before their shipment."""
    lead = F.datediff("delivery_date", "ship_date")
    delivered = F.col("delivery_date").isNotNull()
    sane = delivered & (F.col("delivery_date") >= F.col("ship_date"))
    return shipments.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(delivered).alias("delivered"),
        F.avg(F.when(sane, lead)).cast("double").alias("avg_lead_days"),
        F.max(F.when(sane, lead)).cast("int").alias("max_lead_days"),
        F.count_if(delivered & (F.col("delivery_date") < F.col("ship_date"))).alias("bad_dates"),
    )


def returns_by_reason(item_returns: DataFrame) -> DataFrame:
    """Claims, returned lines and refunded money per return reason. Reasons
    match ignoring case and surrounding blanks and are shown as the trimmed
    text of the group's lowest return id; a missing refund counts as 0."""
    claims = item_returns.dropDuplicates(["return_id"]).withColumn(
        "_reason_key", F.lower(F.trim("return_reason"))
    )
    return claims.groupBy("_reason_key").agg(
        F.min_by(F.trim("return_reason"), "return_id").alias("return_reason"),
        F.count_distinct("return_id").alias("claims"),
        F.count_distinct("order_item_id").alias("lines"),
        F.sum(F.coalesce("refund_amount_egp", F.lit(0))).cast("decimal(38,2)").alias("refunded_egp"),
    ).drop("_reason_key")


def return_rate_by_category(
    order_headers: DataFrame,
    order_items: DataFrame,
    item_returns: DataFrame,
    products: DataFrame,
    subcategories: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Per product category: current lines of delivered orders, those with at
    least one return claim, and their share (12 places, half up)."""
    delivered = orders_delivered(order_headers).select("order_id")
    lines = current_lines(order_items).select("order_item_id", "order_id", "product_id").join(
        delivered, "order_id", "left_semi"
    )
    cats = product_hierarchy(products, subcategories, categories).select("product_id", "category_name")
    flagged = returned_line_ids(item_returns).withColumn("_returned", F.lit(1))
    return (
        lines.join(cats, "product_id", "inner")
        .join(flagged, "order_item_id", "left")
        .groupBy("category_name")
        .agg(F.count(F.lit(1)).alias("lines"), F.count("_returned").alias("returned"))
        .withColumn("return_rate", rounded_ratio(F.col("returned"), F.col("lines"), 24, 12))
    )


def monthly_gmv_trend(order_headers: DataFrame, order_items: DataFrame) -> DataFrame:
    """Gross merchandise value per calendar month from the first to the last
    month with sales (empty months as 0), with the previous month's value and
    month-over-month growth.

    The sales are read once and summed to months. The months then fit in one row
    (a calendar has few), from which the gaps are filled."""
    lines = sales_lines(order_headers, order_items, ("order_date",))
    monthly = lines.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.sum(line_revenue()).cast("decimal(38,2)").alias("gmv")
    )
    calendar = monthly.where(F.col("month").isNotNull()).agg(
        F.min("month").alias("first"),
        F.max("month").alias("last"),
        F.map_from_entries(F.collect_list(F.struct("month", "gmv"))).alias("by_month"),
    )

    def gmv_of(month):
        return F.coalesce(F.try_element_at("by_month", month), F.lit(0).cast("decimal(38,2)"))

    month = F.col("month")
    months = calendar.select(
        F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"), "first", "by_month"
    ).select(
        "month",
        gmv_of(month).alias("gmv"),
        F.when(month > F.col("first"), gmv_of(F.add_months(month, -1))).alias("prev_gmv"),
    )
    growth = F.when(
        F.col("prev_gmv").isNull() | (F.col("prev_gmv") == 0), F.lit(None).cast("double")
    ).otherwise((F.col("gmv") - F.col("prev_gmv")).cast("double") / F.col("prev_gmv").cast("double"))
    return months.withColumn("growth", growth)


def customer_order_summary(order_headers: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per customer with sales: orders, first and last order dates, spend and
    average order value. Lines are summed per order first."""
    lines = sales_lines(order_headers, order_items, ("customer_id", "order_date"))
    per_order = lines.groupBy("order_id", "customer_id", "order_date").agg(
        F.sum(line_revenue()).alias("order_gmv")
    )
    return (
        per_order.groupBy("customer_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.sum("order_gmv").cast("decimal(38,2)").alias("gmv"),
        )
        .withColumn("aov", rounded_ratio(F.col("gmv"), F.col("orders"), 38, 6))
    )


def cohort_repeat_purchase(customers: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Per signup-month cohort: customers, buyers (at least one non-cancelled
    current order), repeaters (two or more) and the repeaters' share of buyers."""
    people = current_customers(customers).select(
        "customer_id", F.trunc("signup_date", "month").alias("cohort_month")
    )
    orders = (
        current_orders(order_headers)
        .where(status_is_not("order_status", "Cancelled"))
        .groupBy("customer_id")
        .agg(F.count_distinct("order_id").alias("_orders"))
    )
    return (
        people.join(orders, "customer_id", "left")
        .groupBy("cohort_month")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(F.col("_orders") >= 1).alias("buyers"),
            F.count_if(F.col("_orders") >= 2).alias("repeaters"),
        )
        .withColumn("repeat_share", rounded_ratio(F.col("repeaters"), F.col("buyers"), 24, 12))
    )


def late_arriving_orders(order_headers: DataFrame, days: int = 7) -> DataFrame:
    """Orders whose first extract landed more than ``days`` whole days after
    the order date (UTC calendar days)."""
    first = order_headers.groupBy("order_id").agg(
        F.min("ingested_at").alias("first_ingested_at"),
        F.min_by("order_date", "ingested_at").alias("order_date"),
    )
    # The UTC calendar day of the landing instant, whatever the session time zone.
    landed_on = F.date_from_unix_date(F.floor(F.unix_seconds("first_ingested_at") / 86400).cast("int"))
    delay = F.datediff(landed_on, F.col("order_date"))
    return first.select(
        "order_id", "order_date", "first_ingested_at", delay.cast("int").alias("delay_days")
    ).where(F.col("delay_days") > days)


def payment_reconciliation(order_headers: DataFrame, payments: DataFrame) -> DataFrame:
    """Current orders flagged paid without a successful payment (Paid or
    Refunded), or with one but not flagged paid."""
    succeeded = status_is("payment_status", "Paid") | status_is("payment_status", "Refunded")
    per_order = (
        payments.dropDuplicates(["payment_id"])
        .groupBy("order_id")
        .agg(
            F.count_if(F.coalesce(succeeded, F.lit(False))).alias("paid_attempts"),
            F.count_if(~F.coalesce(succeeded, F.lit(False))).alias("failed_attempts"),
        )
    )
    orders = current_orders(order_headers).select("order_id", "is_paid")
    joined = orders.join(per_order, "order_id", "left").fillna(0, ["paid_attempts", "failed_attempts"])
    issue = F.when(F.col("is_paid") & (F.col("paid_attempts") == 0), F.lit("flag_without_payment")).when(
        ~F.col("is_paid") & (F.col("paid_attempts") > 0), F.lit("payment_without_flag")
    )
    return joined.withColumn("issue", issue).where(F.col("issue").isNotNull()).select(
        "order_id", "is_paid", "paid_attempts", "failed_attempts", "issue"
    )


def refund_vs_line_value(order_items: DataFrame, item_returns: DataFrame) -> DataFrame:
    """Current lines whose refunds (missing refunds as 0, repeated claims once)
    exceed the line's value."""
    refunds = (
        item_returns.dropDuplicates(["return_id"])
        .groupBy("order_item_id")
        .agg(
            F.sum(F.coalesce("refund_amount_egp", F.lit(0))).cast("decimal(38,2)").alias("refunded"),
            F.count_distinct("return_id").alias("claims"),
        )
    )
    lines = current_lines(order_items).select(
        "order_item_id", line_revenue().cast("decimal(38,2)").alias("line_value")
    )
    return (
        lines.join(refunds, "order_item_id", "inner")
        .where(F.col("refunded") > F.col("line_value"))
        .select("order_item_id", "line_value", "refunded", "claims")
    )


AGE_BUCKETS = (("0-3", 0, 3), ("4-7", 4, 7), ("8-14", 8, 14), ("15+", 15, None))


def open_shipments_aging(shipments: DataFrame, as_of: str = "2025-12-31") -> DataFrame:
    """Shipments without a delivery date shipped on or before ``as_of``, by
    carrier and age bucket (days from ship date to ``as_of``)."""
    ref = F.to_date(F.lit(as_of))
    age = F.datediff(ref, F.col("ship_date"))
    bucket = F.lit(None).cast("string")
    for label, lo, hi in reversed(AGE_BUCKETS):
        cond = age >= lo if hi is None else (age >= lo) & (age <= hi)
        bucket = F.when(cond, F.lit(label)).otherwise(bucket)
    return (
        shipments.where(F.col("delivery_date").isNull() & (F.col("ship_date") <= ref))
        .withColumn("age_bucket", bucket)
        .groupBy("carrier", "age_bucket")
        .agg(F.count(F.lit(1)).alias("shipments"), F.min("ship_date").alias("oldest_ship_date"))
    )


def order_status_transitions(order_headers: DataFrame) -> DataFrame:
    """How orders move between canonical statuses across their successive
    extracted versions: ``(from_status, to_status, orders, transitions)``."""
    versions = order_headers.dropDuplicates(["order_id", "ingested_at"]).select(
        "order_id", "ingested_at", canonical_status("order_status").alias("status")
    )
    w = Window.partitionBy("order_id").orderBy("ingested_at")
    steps = versions.withColumn("from_status", F.lag("status").over(w)).where(
        F.col("from_status").isNotNull() & (F.col("from_status") != F.col("status"))
    )
    return steps.groupBy("from_status", F.col("status").alias("to_status")).agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("transitions")
    )


def delivery_times_by_governorate(
    order_headers: DataFrame, shipments: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Delivery lead time per ship-to governorate and carrier: shipments,
    delivered shipments, mean and maximum days from ship to delivery (over
    deliveries not dated before their shipment) and deliveries dated before
    it. Shipments reach the governorate through their current order's
    ship-to address; shipments of unknown orders or addresses drop out.

    Shipments are summed per order and carrier first, so the address lookup
    runs at order grain."""
    lead = F.datediff("delivery_date", "ship_date")
    delivered = F.col("delivery_date").isNotNull()
    sane = delivered & (F.col("delivery_date") >= F.col("ship_date"))
    per_order = shipments.groupBy("order_id", "carrier").agg(
        F.count(F.lit(1)).alias("_shipments"),
        F.count_if(delivered).alias("_delivered"),
        F.sum(F.when(sane, lead)).alias("_lead_sum"),
        F.count_if(sane).alias("_lead_n"),
        F.max(F.when(sane, lead)).alias("_lead_max"),
        F.count_if(delivered & (F.col("delivery_date") < F.col("ship_date"))).alias("_bad"),
    )
    orders = current_orders(order_headers).select("order_id", "ship_to_address_id")
    places = addresses.dropDuplicates(["address_id"]).select(
        F.col("address_id").alias("ship_to_address_id"), "governorate"
    )
    return (
        per_order.join(orders, "order_id")
        .join(places, "ship_to_address_id")
        .groupBy("governorate", "carrier")
        .agg(
            F.sum("_shipments").cast("bigint").alias("shipments"),
            F.sum("_delivered").cast("bigint").alias("delivered"),
            (F.sum("_lead_sum") / F.sum("_lead_n")).cast("double").alias("avg_lead_days"),
            F.max("_lead_max").cast("int").alias("max_lead_days"),
            F.sum("_bad").cast("bigint").alias("bad_dates"),
        )
    )


def seller_fulfilment_sla(
    order_headers: DataFrame,
    order_items: DataFrame,
    products: DataFrame,
    shipments: DataFrame,
    ship_days: int = 2,
    delivery_days: int = 7,
) -> DataFrame:
    """Per seller and month of order date, over delivered orders holding the
    seller's products: orders, those whose first shipment left within
    ``ship_days`` of the order, those fully delivered within
    ``delivery_days``, and the share meeting both (12 places, half up).

    An order counts for every seller with a current line in it. Shipments
    are reduced to one row per order and sellers to one row per order and
    seller before they meet, so nothing is joined at line grain."""
    delivered = orders_delivered(order_headers).select("order_id", "order_date")
    sellers = (
        current_lines(order_items)
        .select("order_id", "product_id")
        .join(products.dropDuplicates(["product_id"]).select("product_id", "seller_id"), "product_id")
        .select("order_id", "seller_id")
        .distinct()
    )
    per_order = shipments.groupBy("order_id").agg(
        F.min("ship_date").alias("_first_ship"),
        F.max("delivery_date").alias("_last_delivery"),
        (F.count(F.lit(1)) == F.count("delivery_date")).alias("_all_delivered"),
    )
    orders = delivered.join(per_order, "order_id", "left").select(
        "order_id",
        F.trunc("order_date", "month").alias("month"),
        F.coalesce(F.datediff("_first_ship", "order_date") <= ship_days, F.lit(False)).alias("_shipped_on_time"),
        F.coalesce(
            F.col("_all_delivered") & (F.datediff("_last_delivery", "order_date") <= delivery_days), F.lit(False)
        ).alias("_delivered_on_time"),
    )
    return (
        orders.join(sellers, "order_id")
        .groupBy("seller_id", "month")
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            F.count_if("_shipped_on_time").alias("shipped_on_time"),
            F.count_if("_delivered_on_time").alias("delivered_on_time"),
            F.count_if(F.col("_shipped_on_time") & F.col("_delivered_on_time")).alias("_both"),
        )
        .withColumn("on_time_share", rounded_ratio(F.col("_both"), F.col("delivered_orders"), 24, 12))
        .drop("_both")
    )


def customer_lifetime_value(
    order_headers: DataFrame, order_items: DataFrame, item_returns: DataFrame
) -> DataFrame:
    """Per customer and month of activity, counted from the month of the
    customer's first sale (month 0): revenue of sales lines, refunds claimed
    on those lines (repeated claims once, missing refunds as 0, booked in the
    month of the order), net revenue, and the customer's cumulative net
    revenue up to that month.

    Lines and refunds are summed per order before anything else, and the
    running total is a window per customer over that customer's active
    months only."""
    lines = sales_lines(order_headers, order_items, ("customer_id", "order_date"))
    refunds = (
        item_returns.dropDuplicates(["return_id"])
        .groupBy("order_item_id")
        .agg(F.sum(F.coalesce("refund_amount_egp", F.lit(0))).alias("_refund"))
    )
    per_order = (
        lines.join(refunds, "order_item_id", "left")
        .groupBy("customer_id", "order_id", "order_date")
        .agg(
            F.sum(line_revenue()).alias("_revenue"),
            F.coalesce(F.sum("_refund"), F.lit(0)).alias("_refunds"),
        )
    )
    monthly = per_order.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(
        F.sum("_revenue").cast("decimal(38,2)").alias("revenue_egp"),
        F.sum("_refunds").cast("decimal(38,2)").alias("refunds_egp"),
    )
    by_customer = Window.partitionBy("customer_id")
    running = by_customer.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    net = (F.col("revenue_egp") - F.col("refunds_egp")).cast("decimal(38,2)")
    return monthly.select(
        "customer_id",
        F.months_between("month", F.min("month").over(by_customer)).cast("int").alias("months_since_first"),
        "month",
        "revenue_egp",
        "refunds_egp",
        net.alias("net_egp"),
        F.sum(net).over(running).cast("decimal(38,2)").alias("cumulative_net_egp"),
    )


def analysis_summary(
    order_headers: DataFrame,
    order_items: DataFrame,
    addresses: DataFrame,
    item_returns: DataFrame,
    governorate: str = "South Sinai",
) -> DataFrame:
    """One row: GMV, orders, AOV, sales shipped to ``governorate`` and the
    return rate of delivered lines.

    Sales lines are summed per order with the order's ship-to address, so
    the address lookup and all three sales figures come from one order-grain
    pass."""
    per_order = sales_lines(order_headers, order_items, ("ship_to_address_id",)).groupBy(
        "order_id", "ship_to_address_id"
    ).agg(F.sum(line_revenue()).alias("order_gmv"))
    places = addresses.where(status_is("governorate", governorate)).select(
        F.col("address_id").alias("ship_to_address_id"), F.lit(True).alias("_in_region")
    ).dropDuplicates(["ship_to_address_id"])
    sales = per_order.join(places, "ship_to_address_id", "left").agg(
        F.sum("order_gmv").cast("decimal(38,2)").alias("gmv"),
        F.count_distinct("order_id").alias("orders"),
        F.sum(F.when(F.col("_in_region"), F.col("order_gmv"))).cast("decimal(38,2)").alias("south_sinai_sales"),
    )
    rate = return_rate(order_headers, order_items, item_returns)
    # Both parts are single rows; stacking them and taking each column's one
    # non-NULL value combines them without a join.
    combined = sales.unionByName(rate, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in ("gmv", "orders", "south_sinai_sales", "return_rate")]
    )
    return combined.select(
        "gmv",
        "orders",
        rounded_ratio(F.col("gmv"), F.col("orders"), 38, 6).alias("aov"),
        "south_sinai_sales",
        "return_rate",
    )


def analysis_run(spark: SparkSession, data_dir: str, results_root: str) -> DataFrame:
    """Compute the summary row and store it as table ``analysis_summary``
    under ``results_root``; returns the stored row."""
    t = SourceTables(spark, data_dir)
    summary = analysis_summary(t.order_headers, t.order_items, t.addresses, t.item_returns)
    return replace_table(summary.repartition(1), results_root, "analysis_summary")


# ---------------------------------------------------------------------------
# Jobs over a folder of source tables
# ---------------------------------------------------------------------------


def order_totals_reconciliation_job(spark, data_dir):
    t = SourceTables(spark, data_dir)
    return order_totals_reconciliation(t.order_headers, t.order_items, t.order_totals)


def payment_outcomes_job(spark, data_dir):
    return payment_outcomes(SourceTables(spark, data_dir).payments)


def shipment_lead_times_job(spark, data_dir):
    return shipment_lead_times(SourceTables(spark, data_dir).shipments)


def returns_by_reason_job(spark, data_dir):
    return returns_by_reason(SourceTables(spark, data_dir).item_returns)


def return_rate_by_category_job(spark, data_dir):
    t = SourceTables(spark, data_dir)
    return return_rate_by_category(
        t.order_headers, t.order_items, t.item_returns, t.products, t.subcategories, t.categories
    )


def monthly_gmv_trend_job(spark, data_dir):
    t = SourceTables(spark, data_dir)
    return monthly_gmv_trend(t.order_headers, t.order_items)


def customer_order_summary_job(spark, data_dir):
    t = SourceTables(spark, data_dir)
    return customer_order_summary(t.order_headers, t.order_items)


def cohort_repeat_purchase_job(spark, data_dir):
    t = SourceTables(spark, data_dir)
    return cohort_repeat_purchase(t.customers, t.order_headers)


def late_arriving_orders_job(spark, data_dir):
    return late_arriving_orders(SourceTables(spark, data_dir).order_headers)


def payment_reconciliation_job(spark, data_dir):
    t = SourceTables(spark, data_dir)
    return payment_reconciliation(t.order_headers, t.payments)


def refund_vs_line_value_job(spark, data_dir):
    t = SourceTables(spark, data_dir)
    return refund_vs_line_value(t.order_items, t.item_returns)


def open_shipments_aging_job(spark, data_dir):
    return open_shipments_aging(SourceTables(spark, data_dir).shipments)


def order_status_transitions_job(spark, data_dir):
    return order_status_transitions(SourceTables(spark, data_dir).order_headers)


def delivery_times_by_governorate_job(spark, data_dir):
    t = SourceTables(spark, data_dir)
    return delivery_times_by_governorate(t.order_headers, t.shipments, t.addresses)


def seller_fulfilment_sla_job(spark, data_dir):
    t = SourceTables(spark, data_dir)
    return seller_fulfilment_sla(t.order_headers, t.order_items, t.products, t.shipments)


def customer_lifetime_value_job(spark, data_dir):
    t = SourceTables(spark, data_dir)
    return customer_lifetime_value(t.order_headers, t.order_items, t.item_returns)


def analysis_run_job(spark, data_dir):
    return analysis_run(spark, data_dir, scratch_path(spark, "analysis"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

ORDER_TOTALS_RECONCILIATION_SQL = (
    "with "
    + CURRENT_VERSIONS_SQL
    + """,
pl as (select order_id, cast(sum(quantity * unit_price_egp) as decimal(38,2)) lines_subtotal
       from cur_lines group by 1),
j as (select o.order_id, pl.lines_subtotal, t.subtotal_egp stored_subtotal,
             (t.subtotal_egp + t.shipping_fee_egp + t.vat_egp = t.gross_egp) gross_check
      from cur_orders o left join pl using (order_id) left join order_totals t using (order_id)
      where pl.lines_subtotal is not null or t.subtotal_egp is not null)
select order_id, lines_subtotal, stored_subtotal,
       cast(stored_subtotal - lines_subtotal as decimal(38,2)) difference, gross_check
from j
where lines_subtotal is null or stored_subtotal is null or lines_subtotal <> stored_subtotal
   or not gross_check"""
)

PAYMENT_OUTCOMES_SQL = """
with p as (select * from payments qualify row_number() over (partition by payment_id) = 1)
select payment_method, payment_status, count(distinct payment_id) attempts,
       count(distinct order_id) orders, count(failure_reason) with_reason
from p group by 1, 2
"""

SHIPMENT_LEAD_TIMES_SQL = """
select carrier, count(*) shipments, count(delivery_date) delivered,
       avg(case when delivery_date >= ship_date then date_diff('day', ship_date, delivery_date) end) avg_lead_days,
       cast(max(case when delivery_date >= ship_date then date_diff('day', ship_date, delivery_date) end) as integer)
         max_lead_days,
       count(*) filter (where delivery_date < ship_date) bad_dates
from shipments group by carrier
"""

RETURNS_BY_REASON_SQL = """
with r as (select * from item_returns qualify row_number() over (partition by return_id) = 1)
select arg_min(trim(return_reason), return_id) return_reason, count(distinct return_id) claims,
       count(distinct order_item_id) lines,
       cast(sum(coalesce(refund_amount_egp, 0)) as decimal(38,2)) refunded_egp
from r group by lower(trim(return_reason))
"""

RETURN_RATE_BY_CATEGORY_SQL = (
    "with "
    + CURRENT_VERSIONS_SQL
    + """,
l as (select l.order_item_id, c.category_name,
             l.order_item_id in (select order_item_id from item_returns) returned
      from cur_lines l join cur_orders o using (order_id)
      join products p on l.product_id = p.product_id
      join subcategories s on p.subcategory_id = s.subcategory_id
      join categories c on s.category_id = c.category_id
      where lower(rtrim(o.order_status)) = 'delivered'),
g as (select category_name, count(*) lines, count(*) filter (where returned) returned from l group by 1)
select category_name, lines, returned, """
    + exact_count_ratio_sql("returned", "lines", 12)
    + """ return_rate from g"""
)

MONTHLY_GMV_TREND_SQL = (
    "with "
    + CURRENT_VERSIONS_SQL
    + """,
m as (select date_trunc('month', order_date) as m, cast(sum(quantity * unit_price_egp) as decimal(38,2)) gmv
      from sale_lines group by 1),
s as (select cast(unnest(generate_series(min(m), max(m), interval 1 month)) as date) as m from m),
f as (select s.m, coalesce(m.gmv, 0) gmv from s left join m on s.m = m.m),
p as (select f.m, f.gmv, lag(f.gmv) over (order by f.m) prev_gmv from f)
select m as "month", cast(gmv as decimal(38,2)) gmv, cast(prev_gmv as decimal(38,2)) prev_gmv,
       case when prev_gmv is null or prev_gmv = 0 then null
            else cast(gmv - prev_gmv as double) / cast(prev_gmv as double) end growth
from p"""
)

CUSTOMER_ORDER_SUMMARY_SQL = (
    "with "
    + CURRENT_VERSIONS_SQL
    + """,
c as (select customer_id, count(distinct order_id) orders, min(order_date) first_order_date,
             max(order_date) last_order_date, cast(sum(quantity * unit_price_egp) as decimal(38,2)) gmv
      from sale_lines group by 1)
select customer_id, orders, first_order_date, last_order_date, gmv, """
    + exact_ratio_sql("gmv", "orders", 6)
    + """ aov from c"""
)

COHORT_REPEAT_PURCHASE_SQL = (
    "with "
    + CURRENT_VERSIONS_SQL
    + """,
cu as (select * from customers qualify row_number() over (partition by customer_id order by updated_at desc) = 1),
n as (select customer_id, count(distinct order_id) k from cur_orders
      where order_status is not null and lower(rtrim(order_status)) <> 'cancelled' group by 1),
g as (select date_trunc('month', signup_date) cohort_month, count(*) customers,
             count(*) filter (where k >= 1) buyers, count(*) filter (where k >= 2) repeaters
      from cu left join n using (customer_id) group by 1)
select cast(cohort_month as date) cohort_month, customers, buyers, repeaters, """
    + exact_count_ratio_sql("repeaters", "buyers", 12)
    + """ repeat_share from g"""
)

LATE_ARRIVING_ORDERS_SQL = """
with f as (select order_id, min(ingested_at) first_ingested_at, arg_min(order_date, ingested_at) order_date
           from order_headers group by 1)
select order_id, order_date, first_ingested_at,
       cast(date_diff('day', order_date, cast(timezone('UTC', first_ingested_at) as date)) as integer) delay_days
from f where date_diff('day', order_date, cast(timezone('UTC', first_ingested_at) as date)) > 7
"""

PAYMENT_RECONCILIATION_SQL = (
    "with "
    + CURRENT_VERSIONS_SQL
    + """,
p as (select * from payments qualify row_number() over (partition by payment_id) = 1),
a as (select order_id,
             count(*) filter (where lower(rtrim(payment_status)) in ('paid', 'refunded')) paid_attempts,
             count(*) filter (where lower(rtrim(payment_status)) not in ('paid', 'refunded')
                              or payment_status is null) failed_attempts
      from p group by 1),
j as (select o.order_id, o.is_paid, coalesce(a.paid_attempts, 0) paid_attempts,
             coalesce(a.failed_attempts, 0) failed_attempts
      from cur_orders o left join a using (order_id))
select order_id, is_paid, paid_attempts, failed_attempts,
       case when is_paid then 'flag_without_payment' else 'payment_without_flag' end issue
from j where (is_paid and paid_attempts = 0) or (not is_paid and paid_attempts > 0)"""
)

REFUND_VS_LINE_VALUE_SQL = (
    "with "
    + CURRENT_VERSIONS_SQL
    + """,
r as (select * from item_returns qualify row_number() over (partition by return_id) = 1),
g as (select order_item_id, cast(sum(coalesce(refund_amount_egp, 0)) as decimal(38,2)) refunded,
             count(distinct return_id) claims from r group by 1)
select l.order_item_id, cast(l.quantity * l.unit_price_egp as decimal(38,2)) line_value, g.refunded, g.claims
from cur_lines l join g using (order_item_id)
where g.refunded > l.quantity * l.unit_price_egp"""
)

OPEN_SHIPMENTS_AGING_SQL = """
with o as (select carrier, ship_date, date_diff('day', ship_date, date '2025-12-31') age
           from shipments where delivery_date is null and ship_date <= date '2025-12-31')
select carrier, case when age <= 3 then '0-3' when age <= 7 then '4-7' when age <= 14 then '8-14' else '15+' end
       age_bucket, count(*) shipments, min(ship_date) oldest_ship_date
from o group by 1, 2
"""

ORDER_STATUS_TRANSITIONS_SQL = """
with v as (select order_id, ingested_at,
                  case lower(trim(order_status))
                    when 'delivered' then 'Delivered' when 'shipped' then 'Shipped'
                    when 'processing' then 'Processing' when 'pending' then 'Pending'
                    when 'cancelled' then 'Cancelled' when 'returned' then 'Returned'
                    else 'unknown' end status
           from (select distinct * from order_headers)),
s as (select order_id, lag(status) over (partition by order_id order by ingested_at) from_status,
             status to_status from v)
select from_status, to_status, count(distinct order_id) orders, count(*) transitions
from s where from_status is not null and from_status <> to_status group by 1, 2
"""

DELIVERY_TIMES_BY_GOVERNORATE_SQL = (
    "with "
    + CURRENT_VERSIONS_SQL
    + """,
a as (select * from addresses qualify row_number() over (partition by address_id) = 1)
select a.governorate, s.carrier, count(*) shipments, count(s.delivery_date) delivered,
       avg(case when s.delivery_date >= s.ship_date then date_diff('day', s.ship_date, s.delivery_date) end)
         avg_lead_days,
       cast(max(case when s.delivery_date >= s.ship_date then date_diff('day', s.ship_date, s.delivery_date) end)
            as integer) max_lead_days,
       count(*) filter (where s.delivery_date < s.ship_date) bad_dates
from shipments s join cur_orders o on s.order_id = o.order_id
join a on o.ship_to_address_id = a.address_id
group by a.governorate, s.carrier"""
)

SELLER_FULFILMENT_SLA_SQL = (
    "with "
    + CURRENT_VERSIONS_SQL
    + """,
d as (select order_id, order_date from cur_orders where lower(rtrim(order_status)) = 'delivered'),
s as (select distinct l.order_id, p.seller_id from cur_lines l
      join (select * from products qualify row_number() over (partition by product_id) = 1) p
        on l.product_id = p.product_id),
sh as (select order_id, min(ship_date) first_ship, max(delivery_date) last_delivery,
              count(*) = count(delivery_date) all_delivered from shipments group by 1),
o as (select d.order_id, date_trunc('month', d.order_date) m,
             coalesce(date_diff('day', d.order_date, sh.first_ship) <= 2, false) ship_ok,
             coalesce(sh.all_delivered and date_diff('day', d.order_date, sh.last_delivery) <= 7, false) deliver_ok
      from d left join sh using (order_id)),
g as (select s.seller_id, cast(o.m as date) m, count(*) delivered_orders,
             count(*) filter (where ship_ok) shipped_on_time, count(*) filter (where deliver_ok) delivered_on_time,
             count(*) filter (where ship_ok and deliver_ok) both_ok
      from o join s using (order_id) group by 1, 2)
select seller_id, m as "month", delivered_orders, shipped_on_time, delivered_on_time, """
    + exact_count_ratio_sql("both_ok", "delivered_orders", 12)
    + """ on_time_share from g"""
)

CUSTOMER_LIFETIME_VALUE_SQL = (
    "with "
    + CURRENT_VERSIONS_SQL
    + """,
r as (select order_item_id, sum(coalesce(refund_amount_egp, 0)) refund
      from (select * from item_returns qualify row_number() over (partition by return_id) = 1) group by 1),
m as (select s.customer_id, date_trunc('month', s.order_date) m,
             cast(sum(s.quantity * s.unit_price_egp) as decimal(38,2)) revenue_egp,
             cast(coalesce(sum(r.refund), 0) as decimal(38,2)) refunds_egp
      from sale_lines s left join r using (order_item_id) group by 1, 2)
select customer_id,
       cast(date_diff('month', min(m) over (partition by customer_id), m) as integer) months_since_first,
       cast(m as date) as "month", revenue_egp, refunds_egp,
       cast(revenue_egp - refunds_egp as decimal(38,2)) net_egp,
       cast(sum(revenue_egp - refunds_egp) over (partition by customer_id order by m
            rows between unbounded preceding and current row) as decimal(38,2)) cumulative_net_egp
from m"""
)

ANALYSIS_RUN_SQL = (
    "with "
    + CURRENT_VERSIONS_SQL
    + """,
k as (select cast(sum(quantity * unit_price_egp) as decimal(38,2)) gmv, count(distinct order_id) orders,
             cast(sum(case when lower(rtrim(a.governorate)) = 'south sinai' then quantity * unit_price_egp end)
                  as decimal(38,2)) south_sinai_sales
      from sale_lines s left join addresses a on s.ship_to_address_id = a.address_id),
lines as (select distinct i.order_item_id from order_items i join cur_orders o using (order_id)
          where lower(rtrim(o.order_status)) = 'delivered'),
c as (select count(*) n,
             count(*) filter (where order_item_id in (select order_item_id from item_returns)) r from lines)
select gmv, orders, """
    + exact_ratio_sql("gmv", "orders", 6)
    + """ aov, south_sinai_sales, """
    + exact_count_ratio_sql("r", "n", 12)
    + """ return_rate from k, c"""
)
