"""Forecasts with a back-test: weekly sales of each center, and guests who return.

Both use only lines paid up to a cutoff and put what happened afterwards beside
the forecast, so that their error can be followed from run to run.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekledger.functions.filters import is_sale
from weekledger.functions.measures import ratio
from weekledger.plans.scope import setup
from weekledger.sources.tables import Tables

SALES_CUTOFF = date(2024, 9, 1)
GUEST_CUTOFF = date(2024, 8, 25)
WEEKS_AHEAD = 8
LEVEL_WEEKS = 13
YEAR_WEEKS = 52
RETURN_DAYS = 56
MONEY = "decimal(38,4)"


def _last_day(t: Tables) -> Column:
    """The latest payment date of all lines."""
    return t.lines.agg(F.max("payment_date")).scalar()


def center_sales_forecast(spark: SparkSession, source: str | Tables, cutoff: date = SALES_CUTOFF) -> DataFrame:
    """Expected sales of every active center in each of the eight weeks after
    ``cutoff`` (a Sunday), beside actual sales and those of the week 364 days
    earlier.

    A center's level is its average week in the last quarter. The season comes
    from all centers together, since a single center's week last year is mostly
    noise: how the same week last year compared with the quarter before it.
    Centers without sales in the last 52 weeks have no forecast.
    """
    t, _ = setup(spark, source, None)
    if cutoff.weekday() != 6:
        raise ValueError(f"weeks end on a Sunday, got {cutoff}")
    first, last = cutoff - timedelta(weeks=YEAR_WEEKS + LEVEL_WEEKS), cutoff + timedelta(weeks=WEEKS_AHEAD)
    lines = t.dedupe(t.lines.filter(is_sale() & (F.col("payment_date") > F.lit(first)) & (F.col("payment_date") <= F.lit(last)))
                     .select("invoice_no", "line_no", "center_id", "payment_date", "revenue"))
    # Week 1 is the first after the cutoff, week 0 the last before it.
    week = F.ceil(F.datediff("payment_date", F.lit(cutoff)) / 7).cast("int")
    weekly = lines.groupBy("center_id", week.alias("week")).agg(F.sum("revenue").alias("sales"))
    recent = F.col("week").between(1 - LEVEL_WEEKS, 0)

    def by_week(shift: int) -> Column:
        """A map from forecast week to sales ``shift`` weeks earlier."""
        own = F.col("week") + shift
        return F.map_from_entries(F.collect_list(F.when(own.between(1, WEEKS_AHEAD), F.struct(own, F.col("sales")))))

    season = (weekly.filter(F.col("week") <= WEEKS_AHEAD - YEAR_WEEKS).groupBy("week").agg(F.sum("sales").alias("sales"))
              .select("week", ratio(F.col("sales"), F.avg(F.when(F.col("week") <= -YEAR_WEEKS, F.col("sales"))).over(Window.partitionBy())).alias("season"))
              .select((F.col("week") + YEAR_WEEKS).alias("week"), "season").filter("week > 0"))
    centers = (weekly.groupBy("center_id").agg(
        F.max(F.col("week").between(1 - YEAR_WEEKS, 0)).alias("active"),
        (F.coalesce(F.sum(F.when(recent, F.col("sales"))), F.lit(0)).cast("double") / LEVEL_WEEKS).alias("level"),
        by_week(0).alias("sold"), by_week(YEAR_WEEKS).alias("sold_before")).filter("active"))
    rows = centers.withColumn("week", F.explode(F.sequence(F.lit(1), F.lit(WEEKS_AHEAD)))).join(season, "week", "left")
    start = F.date_add(F.lit(cutoff), F.col("week") * 7 - 6)
    zero = F.lit(0).cast(MONEY)
    return rows.select(
        "center_id", start.alias("week_start"), (F.col("level") * F.coalesce("season", F.lit(1.0))).alias("forecast"),
        F.when(start <= _last_day(t), F.coalesce(F.try_element_at("sold", "week").cast(MONEY), zero)).alias("actual"),
        F.coalesce(F.try_element_at("sold_before", "week").cast(MONEY), zero).alias("last_year"))


def sales_forecast_error(forecast: DataFrame) -> DataFrame:
    """Back-test of ``center_sales_forecast``: summed absolute errors of the
    forecast and of last year's sales, over the weeks that have passed."""
    def error(column: str) -> Column:
        return F.sum(F.abs(F.col(column) - F.col("actual")).cast("double"))
    return forecast.filter("actual is not null").agg(error("forecast").alias("forecast_error"), error("last_year").alias("last_year_error"))


# ---- Guests who return -------------------------------------------------------

def _habit(visits: Column, last_visit: Column, cutoff: Column) -> list[Column]:
    """The cell a guest belongs to: visits so far and weeks since the last one,
    in steps that double."""
    return [F.least(F.floor(F.log2(visits)), F.lit(4)).alias("often"),
            F.floor(F.log2(1 + F.datediff(cutoff, last_visit) / 7)).alias("long_ago")]


def guest_return_forecast(spark: SparkSession, source: str | Tables, cutoff: date = GUEST_CUTOFF) -> DataFrame:
    """How likely each guest is to visit within the 56 days after ``cutoff``,
    and whether they did (null while the 56 days aren't over).

    Guests are compared with those who had come as often and as recently at two
    earlier cutoffs, 56 and 112 days before: the share of those who returned is
    the estimate, drawn towards the overall share where few guests are alike.
    """
    t, _ = setup(spark, source, None)
    ends = [cutoff - timedelta(days=back) for back in (0, RETURN_DAYS, 2 * RETURN_DAYS)]
    days = (t.lines.filter(is_sale() & (F.col("guest_code") != 0) & (F.col("payment_date") <= F.lit(cutoff + timedelta(days=RETURN_DAYS))))
            .select("guest_code", "payment_date").distinct())
    figures = []
    for i, end in enumerate(ends):
        before = F.col("payment_date") <= F.lit(end)
        within = ~before & (F.col("payment_date") <= F.lit(end + timedelta(days=RETURN_DAYS)))
        figures += [F.count(F.when(before, 1)).alias(f"visits{i}"), F.max(F.when(before, F.col("payment_date"))).alias(f"last{i}"),
                    F.coalesce(F.max(within), F.lit(False)).alias(f"back{i}")]
    guests = (days.groupBy("guest_code").agg(*figures)
              .select("guest_code", F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(end).alias("end"), F.col(f"visits{i}").alias("visits"),
                                                                 F.col(f"last{i}").alias("last_visit"), F.col(f"back{i}").alias("returned"))
                                                        for i, end in enumerate(ends)])).alias("g"))
              .select("guest_code", "g.*").filter("visits > 0")
              .select("*", *_habit(F.col("visits"), F.col("last_visit"), F.col("end"))))
    back = F.col("returned").cast("int")
    cells = guests.filter("i > 0").groupBy("often", "long_ago").agg(F.sum(back).alias("back"), F.count("*").alias("alike"))
    overall = F.sum("back").over(Window.partitionBy()) / F.sum("alike").over(Window.partitionBy())
    known = cells.select("often", "long_ago", ((F.col("back") + 20 * overall) / (F.col("alike") + 20)).alias("probability"))
    plain = guests.filter("i > 0").agg(F.coalesce(F.avg(back), F.lit(0.5)).alias("plain"))
    over = _last_day(t) >= F.lit(cutoff + timedelta(days=RETURN_DAYS))
    return (guests.filter("i = 0").join(known, ["often", "long_ago"], "left").join(F.broadcast(plain))
            .select("guest_code", "visits", "last_visit", F.coalesce("probability", "plain").alias("return_probability"),
                    F.when(over, F.col("returned")).alias("returned")))


def return_forecast_error(forecast: DataFrame) -> DataFrame:
    """Back-test of ``guest_return_forecast``: its mean squared error, and that
    of giving every guest the true share of those who returned."""
    back = F.col("returned").cast("double")
    return forecast.filter("returned is not null").agg(
        F.avg((F.col("return_probability") - back) ** 2).alias("forecast_error"), F.var_pop(back).alias("plain_share_error"))
