"""Walk-forward test of price models: do news features improve next-day forecasts?

Every half-year is forecast by models that have only seen earlier ones.  The
cases are stored by half-year first, in files whose rows and order depend on
that half-year alone, so later data cannot change what a model is fitted on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewire.plans.forecast import boosted, fit_all
from pricewire.plans.model_data import NEWS_COLUMNS

PRICE_FEATURES = ["previous_close", "mean_7", "mean_14"]
#: Features of each model, by the name of its prediction.
MODELS = {"price_prediction": PRICE_FEATURES, "news_prediction": PRICE_FEATURES + NEWS_COLUMNS}
#: Decimals of predicted changes and mean errors.  Adding up the same numbers can differ in the last bits from one run to the next.
DECIMALS = 12


def news_as_of(matrix: DataFrame, days: DataFrame) -> DataFrame:
    """The latest news row on or before each of ``days`` (column ``day``), 0 before the first one.

    Both sides have a row per calendar day at most, so one ordered pass over them is small.
    """
    news = matrix.select(F.col("date").alias("day"), F.struct(*NEWS_COLUMNS).alias("news"))
    both = days.select("day").distinct().join(news, "day", "full")
    seen = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    latest = both.withColumn("news", F.last("news", ignorenulls=True).over(seen))
    return latest.select("day", *[F.coalesce(F.col(f"news.{c}").cast("double"), F.lit(0.0)).alias(c) for c in NEWS_COLUMNS])


def forecast_cases(panel: DataFrame, matrix: DataFrame) -> DataFrame:
    """One row per symbol and day with a previous close: the change, and what was known the day before.

    ``period_start`` is the first day of the calendar half-year.
    """
    order = Window.partitionBy("symbol").orderBy("trade_date")
    rows = panel.where(F.col("close") > 0).select(
        "symbol",
        "trade_date",
        F.lag("trade_date").over(order).alias("day"),
        F.lag("close").over(order).alias("previous_close"),
        (F.col("close") / F.lag("close").over(order) - 1).alias("change"),
        *[F.avg("close").over(order.rowsBetween(-n, -1)).alias(f"mean_{n}") for n in (7, 14)],
    )
    rows = rows.where(F.col("day").isNotNull())
    half = F.make_date(F.year("trade_date"), F.when(F.month("trade_date") <= 6, 1).otherwise(7), F.lit(1))
    known = rows.join(news_as_of(matrix, rows), "day", "left")
    return known.select(half.alias("period_start"), "symbol", "trade_date", "change", *PRICE_FEATURES, *NEWS_COLUMNS)


def write_cases(cases: DataFrame, path: str) -> None:
    """Store cases by half-year; each file holds the same rows in the same order whatever other half-years hold."""
    parts = int(cases.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["period_start", "symbol", "trade_date"]
    cases.repartition(parts, "symbol").sortWithinPartitions(*keys).write.partitionBy("period_start").parquet(path)


def tested_cases(cases: DataFrame) -> DataFrame:
    """Both predictions beside the actual change, for every case that has an earlier half-year."""
    starts = [r[0] for r in cases.select("period_start").distinct().orderBy("period_start").collect()][1:]
    columns = ["period_start", "symbol", "trade_date", "change", *MODELS]
    keys = [(start, name) for start in starts for name in MODELS]
    earlier = {start: cases.where(F.col("period_start") < F.lit(start)) for start in starts}
    fits = [(boosted(MODELS[name], "change", name), earlier[start]) for start, name in keys]
    models = dict(zip(keys, fit_all(fits, order=("period_start", "symbol", "trade_date"))))
    out = cases.where(F.lit(False)).select(*columns[:4], *[F.lit(0.0).alias(m) for m in MODELS])
    for start in starts:
        part = cases.where(F.col("period_start") == F.lit(start))
        for name in MODELS:
            part = models[start, name].transform(part)
        out = out.unionByName(part.select(*columns[:4], *[F.round(m, DECIMALS).alias(m) for m in MODELS]))
    return out


def news_value(cases: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per half-year: cases learned from and tested, and the mean absolute error without a model and with each."""
    before = Window.orderBy("period_start").rowsBetween(Window.unboundedPreceding, -1)
    sizes = cases.groupBy("period_start").agg(F.count(F.lit(1)).alias("n"))
    learned = sizes.select("period_start", F.sum("n").over(before).alias("n_train"))
    errors = predictions.groupBy("period_start").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.round(F.avg(F.abs("change")), DECIMALS).alias("naive_mae"),
        F.round(F.avg(F.abs(F.col("change") - F.col("price_prediction"))), DECIMALS).alias("price_mae"),
        F.round(F.avg(F.abs(F.col("change") - F.col("news_prediction"))), DECIMALS).alias("news_mae"),
    )
    return errors.join(learned, "period_start").select("period_start", "n_train", "n_test", "naive_mae", "price_mae", "news_mae")
