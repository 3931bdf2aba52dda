"""Predictive jobs: return risk of order lines and a daily GMV forecast.

The return-risk model is a Spark ML pipeline (categorical encoders and a
logistic regression trained with distributed gradient aggregation) fitted on
the current lines of delivered orders and applied to the lines of orders
still open. The forecast carries each governorate's recent daily level on with
the season of the year before, which all governorates share.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souqstar.functions.money import line_revenue
from souqstar.functions.status import status_is
from souqstar.operators.versions import current_customers, current_lines, current_orders
from souqstar.plans.sales import product_hierarchy, returned_line_ids, sales_lines
from souqstar.session import scratch_path
from souqstar.sources.tables import SourceTables, replace_table

OPEN_STATUSES = ("Shipped", "Processing", "Pending")
CATEGORICAL = ("category_name", "seller_type", "segment", "channel", "payment_method")
NUMERIC = ("quantity", "log_price", "discount", "rating", "is_prime", "is_fragile", "warranty_months")


# ---------------------------------------------------------------------------
# Return risk
# ---------------------------------------------------------------------------


def line_features(t: SourceTables) -> DataFrame:
    """Current lines of current orders with the attributes the model uses,
    the order's status and ``returned`` (at least one claim)."""
    # Customers join at order grain and sellers at product grain, so lines meet two joins.
    customers = current_customers(t.customers).select(
        "customer_id", "segment", F.col("is_prime").cast("double").alias("is_prime")
    )
    orders = (
        current_orders(t.order_headers)
        .select("order_id", "customer_id", "channel", "payment_method", "order_status")
        .join(customers, "customer_id", "left")
    )
    sellers = t.sellers.dropDuplicates(["seller_id"]).select(
        "seller_id", "seller_type", F.col("rating").cast("double").alias("rating")
    )
    products = (
        t.products.dropDuplicates(["product_id"])
        .select("product_id", "seller_id", F.col("is_fragile").cast("double").alias("is_fragile"), "warranty_months")
        .join(product_hierarchy(t.products, t.subcategories, t.categories).select("product_id", "category_name"), "product_id")
        .join(sellers, "seller_id", "left")
    )
    flagged = returned_line_ids(t.item_returns).withColumn("returned", F.lit(1.0))
    lines = current_lines(t.order_items).select(
        "order_item_id", "order_id", "product_id", "quantity", "unit_price_egp", "discount_pct"
    )
    return (
        lines.join(orders, "order_id")
        .join(products, "product_id", "left")
        .join(flagged, "order_item_id", "left")
        .select(
            "order_item_id",
            "order_id",
            "order_status",
            *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in CATEGORICAL],
            F.col("quantity").cast("double").alias("quantity"),
            F.log1p(F.col("unit_price_egp").cast("double")).alias("log_price"),
            F.col("discount_pct").cast("double").alias("discount"),
            F.coalesce("rating", F.lit(0.0)).alias("rating"),
            F.coalesce("is_prime", F.lit(0.0)).alias("is_prime"),
            F.coalesce("is_fragile", F.lit(0.0)).alias("is_fragile"),
            F.coalesce(F.col("warranty_months").cast("double"), F.lit(0.0)).alias("warranty_months"),
            F.coalesce("returned", F.lit(0.0)).alias("returned"),
        )
    )


def return_risk_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + list(NUMERIC), outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="returned", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def train_return_risk(features: DataFrame) -> PipelineModel:
    """Fit the model on lines of delivered orders."""
    delivered = features.where(status_is("order_status", "Delivered"))
    return return_risk_pipeline().fit(delivered)


def score_lines(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``(order_item_id, order_id, return_probability)`` for the given lines.

    The weights are written out as an expression. So the result is a plain query that
    holds no model, and runs in any session."""
    *indexers, encoder, _, fitted = model.stages
    weights, score = iter(fitted.coefficients.toArray().tolist()), F.lit(float(fitted.intercept))
    for indexer, size in zip(indexers, encoder.categorySizes):
        known = dict(zip([*indexer.labels, None], [next(weights) for _ in range(int(size))]))
        other = known.pop(None, 0.0)
        if known:
            pairs = F.create_map(*(F.lit(x) for pair in known.items() for x in pair))
            score += F.coalesce(pairs[F.col(indexer.getInputCol())], F.lit(other))
    for name in NUMERIC:
        score += F.col(name) * next(weights)
    return features.select("order_item_id", "order_id", (1 / (1 + F.exp(-score))).alias("return_probability"))


def return_risk(t: SourceTables, work_root: str) -> DataFrame:
    """Train on delivered lines and score the lines of open orders (shipped,
    processing or pending).

    The feature table is written once under ``work_root`` and read back, so
    the optimiser's passes read a stored table instead of recomputing the
    joins for every iteration."""
    features = replace_table(line_features(t), work_root, "return_risk_features")
    model = train_return_risk(features)
    open_lines = features.where(
        F.lower(F.rtrim("order_status")).isin([s.lower() for s in OPEN_STATUSES])
    )
    return score_lines(model, open_lines)


# ---------------------------------------------------------------------------
# Daily GMV forecast
# ---------------------------------------------------------------------------

# Days that give a governorate's level: 26 whole weeks.
LEVEL_DAYS = 182
# A year back to the same weekday.
YEAR = 364


def daily_gmv_by_governorate(t: SourceTables) -> DataFrame:
    """Daily sales per ship-to governorate (spellings that differ in case or outer
    blanks are one) on days with sales: ``(governorate, order_date, gmv)``."""
    lines = sales_lines(t.order_headers, t.order_items, ("order_date", "ship_to_address_id"))
    per_address_day = lines.groupBy("ship_to_address_id", "order_date").agg(F.sum(line_revenue()).alias("gmv"))
    places = t.addresses.select(
        F.col("address_id").alias("ship_to_address_id"), F.initcap(F.trim("governorate")).alias("governorate")
    ).dropDuplicates(["ship_to_address_id"])
    return per_address_day.join(places, "ship_to_address_id").groupBy("governorate", "order_date").agg(
        F.sum("gmv").cast("double").alias("gmv")
    )


def seasonal_factors(totals: dict[dt.date, float], last_day: dt.date, horizon: int) -> list[float]:
    """For each of the ``horizon`` days after ``last_day``, sales of all governorates
    relative to the recent level, as they were a year before.

    Growth is part of last year's change too, so only its square root counts.
    Without a year of history only the weekday makes a difference."""

    def mean(end: dt.date, days: int) -> float:
        return sum(totals.get(end - dt.timedelta(days=i), 0.0) for i in range(days)) / days

    first_day, recent = min(totals), mean(last_day, LEVEL_DAYS)
    weekdays = [0.0] * 7
    for i in range(LEVEL_DAYS):
        day = last_day - dt.timedelta(days=i)
        weekdays[day.weekday()] += totals.get(day, 0.0) / (LEVEL_DAYS / 7)
    factors = []
    for ahead in range(1, horizon + 1):
        day = last_day + dt.timedelta(days=ahead)
        back = dt.timedelta(days=YEAR * -(-(ahead + 14) // YEAR))
        before = mean(last_day - back, LEVEL_DAYS)
        known = before > 0 and last_day - back - dt.timedelta(days=LEVEL_DAYS) >= first_day
        season = (mean(day - back + dt.timedelta(days=14), 29) / before) ** 0.5 if known else 1.0
        factors.append(season * weekdays[day.weekday()] / recent if recent else 0.0)
    return factors


def forecast_daily_gmv(daily: DataFrame, horizon: int = 90) -> DataFrame:
    """Forecast of the ``horizon`` days after the last sales day, per
    governorate, from a daily series ``(governorate, order_date, gmv)``: the
    governorate's mean of the last ``LEVEL_DAYS`` days times the season that all
    governorates share, with a 95% band from the spread of those days."""
    # One row a calendar day, however many orders there are.
    totals = {row.order_date: row.gmv for row in daily.groupBy("order_date").agg(F.sum("gmv").alias("gmv")).collect()}
    totals.pop(None, None)
    last_day = max(totals, default=None)
    factors = seasonal_factors(totals, last_day, horizon) if totals else []
    days = min(LEVEL_DAYS, (last_day - min(totals)).days + 1) if totals else 1
    recent = F.when(F.col("order_date") > F.date_sub(F.lit(last_day).cast("date"), days), F.col("gmv")).otherwise(0.0)
    levels = daily.groupBy("governorate").agg(
        (F.sum(recent) / days).alias("level"), (F.sum(recent * recent) / days).alias("square")
    )
    spread = 1.96 * F.sqrt(F.greatest(F.lit(0.0), F.col("square") - F.col("level") * F.col("level")))
    ahead = levels.select(
        "governorate", "level", spread.alias("spread"), F.posexplode(F.lit(factors).cast("array<double>")).alias("i", "factor")
    )
    return ahead.select(
        "governorate",
        F.date_add(F.lit(last_day).cast("date"), F.col("i") + 1).alias("forecast_date"),
        *[
            (F.greatest(F.lit(0.0), value) * F.col("factor")).cast("decimal(38,2)").alias(name)
            for name, value in {
                "gmv_forecast": F.col("level"),
                "gmv_low": F.col("level") - F.col("spread"),
                "gmv_high": F.col("level") + F.col("spread"),
            }.items()
        ],
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of source tables
# ---------------------------------------------------------------------------


def return_risk_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return return_risk(SourceTables(spark, data_dir), scratch_path(spark, "return-risk"))


def daily_gmv_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_daily_gmv(daily_gmv_by_governorate(SourceTables(spark, data_dir)))
