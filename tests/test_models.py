"""Held-out checks of the predictive jobs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from souqstar.plans import models
from souqstar.sources.tables import SourceTables


def test_return_risk_is_calibrated_on_held_out_orders(spark, sf_mid, tmp_path):
    t = SourceTables(spark, sf_mid)
    features = models.line_features(t).where(F.lower(F.rtrim("order_status")) == "delivered")
    features.write.parquet(str(tmp_path / "features"))
    features = spark.read.parquet(str(tmp_path / "features"))
    held_out = F.abs(F.hash("order_id")) % 5 == 0
    model = models.train_return_risk(features.where(~held_out))
    scored = models.score_lines(model, features.where(held_out)).join(
        features.select("order_item_id", "returned"), "order_item_id"
    )
    row = scored.agg(
        F.avg("return_probability").alias("p"), F.avg("returned").alias("y"), F.min("return_probability").alias("lo"),
        F.max("return_probability").alias("hi"), F.count(F.lit(1)).alias("n"),
    ).first()
    assert row.n > 500
    assert 0.0 < row.lo <= row.hi < 1.0
    assert abs(row.p - row.y) < 0.05


def test_return_risk_finds_a_planted_effect(spark, tmp_path):
    """Made-up lines: one category comes back in 60 of 100 cases, the others in 10, and dear
    goods more often."""
    rows = spark.range(6000).select(
        F.col("id").cast("string").alias("order_item_id"),
        F.col("id").cast("string").alias("order_id"),
        F.lit("Delivered").alias("order_status"),
        F.element_at(F.array(*map(F.lit, ("Shoes", "Books", "Toys"))), (F.col("id") % 3 + 1).cast("int")).alias("category_name"),
        *[F.lit("one").alias(c) for c in models.CATEGORICAL[1:]],
        F.rand(1).alias("log_price"),
        *[F.lit(1.0).alias(c) for c in models.NUMERIC if c != "log_price"],
        F.rand(2).alias("chance"),
    )
    risk = F.when(F.col("category_name") == "Shoes", 0.5).otherwise(0.0) + 0.2 * F.col("log_price")
    rows = rows.withColumn("returned", (F.col("chance") < risk).cast("double"))
    rows.write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    model = models.train_return_risk(rows)
    scored = models.score_lines(model, rows)
    by_category = scored.join(rows, "order_item_id").groupBy("category_name").agg(F.avg("return_probability"))
    found = {row[0]: row[1] for row in by_category.collect()}
    assert 0.5 < found["Shoes"] < 0.7 and max(found["Books"], found["Toys"]) < 0.2
    assert scored.join(rows, "order_item_id").where("category_name = 'Books'").corr("return_probability", "log_price") > 0.9
    # The expression gives what the fitted model gives, for categories it has not seen too.
    new = rows.limit(50).withColumn("category_name", F.lit("Garden")).union(rows.limit(50))
    whole = [row.probability[1] for row in model.transform(new).select("probability").collect()]
    assert [row.return_probability for row in models.score_lines(model, new).collect()] == pytest.approx(whole)


def test_return_risk_scores_every_open_line(spark, sf_small, tmp_path):
    t = SourceTables(spark, sf_small)
    scored = models.return_risk(t, str(tmp_path))
    open_lines = models.line_features(t).where(
        F.lower(F.rtrim("order_status")).isin("shipped", "processing", "pending")
    )
    assert scored.count() == open_lines.count() > 0


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_repeating_the_last_days(spark, tmp_path, scale):
    daily = models.daily_gmv_by_governorate(SourceTables(spark, f"{os.environ['TEST_DATA_DIR']}/{scale}"))
    daily.write.parquet(str(tmp_path / "daily"))
    daily = spark.read.parquet(str(tmp_path / "daily"))
    last = daily.agg(F.max("order_date")).first()[0]
    wrong = wrong_repeated = 0.0
    for back in (90, 180, 270, 360):
        cutoff = last - dt.timedelta(days=back)
        train = daily.where(F.col("order_date") <= F.lit(cutoff))
        forecast = models.forecast_daily_gmv(train)
        assert forecast.count() == 90 * train.select("governorate").distinct().count()
        assert forecast.where("not (0 <= gmv_low and gmv_low <= gmv_forecast and gmv_forecast <= gmv_high)").count() == 0

        def sums(rows, value, after):
            some = rows.where(F.col("order_date").between(after + dt.timedelta(days=1), after + dt.timedelta(days=90)))
            return {row[0]: float(row[1]) for row in some.groupBy("governorate").agg(F.sum(value)).collect()}

        actual = sums(daily, "gmv", cutoff)
        repeated = sums(train, "gmv", cutoff - dt.timedelta(days=90))
        expected = sums(forecast.withColumnRenamed("forecast_date", "order_date"), "gmv_forecast", cutoff)
        total = sum(actual.values())
        for place in actual.keys() | expected.keys():
            wrong += abs(expected.get(place, 0.0) - actual.get(place, 0.0)) / total
            wrong_repeated += abs(repeated.get(place, 0.0) - actual.get(place, 0.0)) / total
    assert wrong < wrong_repeated


def test_forecast_of_an_empty_series(spark):
    empty = spark.createDataFrame([], "governorate string, order_date date, gmv double")
    assert models.forecast_daily_gmv(empty).collect() == []
