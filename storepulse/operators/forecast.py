"""Forecasts that every run tests on the latest past: units per store and item, and customers who will buy again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .base import master, products_side, ticket_lines
from .cohorts import loyalty_tickets

YEAR = 364  # days: whole weeks, so that weekdays match


# ---------------------------------------------------------------- demand

def chain_units(days: DataFrame, end: dt.date, horizon: int, trend_days: int = 84) -> tuple[float, float]:
    """All units sold through ``end``, and those expected in the ``horizon`` days after it.

    Expected are the units of the same days a year earlier, times the growth of the latest ``trend_days`` on their year.
    With too little history for that, the daily average goes on.
    """
    past = days.where(F.col("sale_date") <= F.lit(end))
    first, total = past.agg(F.min("sale_date"), F.sum("units")).first()
    if not total or total <= 0:
        return 0.0, 0.0
    span = (end - first).days + 1
    trend = min(trend_days, span - YEAR)
    if trend >= horizon:
        within = lambda back, n: F.sum(F.when(F.col("sale_date").between(end - dt.timedelta(back + n - 1), end - dt.timedelta(back)), F.col("units")))
        year_ago, now, then = past.agg(within(YEAR - horizon, horizon), within(0, trend), within(YEAR, trend)).first()
        if min(year_ago or 0, now or 0, then or 0) > 0:
            return float(total), year_ago * now / then
    return float(total), total * horizon / span


def expected_units(pairs: DataFrame, stores: DataFrame, when: str, total: float, ahead: float) -> Column:
    """The forecast of each pair from its units, those of its item and those of its store.

    If all stores sold the same mix, a pair would have its item's units times its store's share.  How far the pairs really
    differ from that, beyond chance, decides how much a pair's own units count.
    """
    known = F.col(f"units_{when}").isNotNull()
    if total <= 0:
        return F.when(known, F.lit(0.0))
    own, item, store = (F.col(f"{c}_{when}").cast("double") for c in ("units", "item", "store"))
    mix = F.greatest(item * store / total, F.lit(0.0))
    squares, beyond = pairs.agg(F.sum(f"squares_{when}"), F.sum(own * own - 2 * own * mix)).first()
    items = pairs.groupBy("item_id").agg(F.first(item).alias("n")).agg(F.sum(F.col("n") * F.col("n"))).first()[0]
    all_mix = items * stores.agg(F.sum(store * store)).first()[0] / total ** 2  # of every store with every item, sold or not
    chance = float(squares) / total
    differ = max(beyond + all_mix - float(squares), 0.0) / all_mix
    return F.when(known, F.greatest(mix * (chance + differ * own) / (chance + differ * mix), F.lit(0.0)) * (ahead / total))


def demand_forecast(tickets: DataFrame, lines: DataFrame, shops: DataFrame, products: DataFrame, as_of: dt.date | None = None,
                    horizon: int = 28) -> DataFrame:
    """Units expected of each store and item in the ``horizon`` days after ``as_of``, beside a blind test on the last ones."""
    checkpoint_dir(tickets.sparkSession)
    quantity = F.col("quantity")
    sold = (ticket_lines(tickets, lines, shops).groupBy("store_id", "item_id", "sale_date")
            .agg(F.sum(quantity).alias("units"), F.sum(quantity * quantity).alias("squares"))
            .join(products_side(products.select("item_id")), "item_id", "left_semi").checkpoint())
    end = as_of or sold.agg(F.max("sale_date")).first()[0] or dt.date(1970, 1, 1)  # without sales any day will do
    before = end - dt.timedelta(horizon)
    known, early = F.col("sale_date") <= F.lit(end), F.col("sale_date") <= F.lit(before)
    of_item = Window.partitionBy("item_id")  # at most one row for each store
    pairs = (sold.where(known).groupBy("store_id", "item_id")
             .agg(F.sum("units").alias("units_now"), F.sum("squares").alias("squares_now"),
                  F.sum(F.when(early, F.col("units"))).alias("units_then"), F.sum(F.when(early, F.col("squares"))).alias("squares_then"),
                  F.coalesce(F.sum(F.when(~early, F.col("units"))), F.lit(0)).alias("recent_units"))
             .withColumns({f"item_{w}": F.sum(f"units_{w}").over(of_item) for w in ("now", "then")}))
    stores = pairs.groupBy("store_id").agg(*[F.sum(f"units_{w}").alias(f"store_{w}") for w in ("now", "then")]).checkpoint()
    pairs = pairs.join(master(stores, "shops"), "store_id").checkpoint()
    days = sold.groupBy("sale_date").agg(F.sum("units").alias("units"))
    forecast = {w: expected_units(pairs, stores, w, *chain_units(days, day, horizon)) for w, day in (("now", end), ("then", before))}
    return pairs.select("store_id", "item_id", "recent_units", forecast["then"].alias("test_forecast"), forecast["now"].alias("next_forecast"))


# ---------------------------------------------------------------- customers

def loyalty_return_forecast(tickets: DataFrame, token: Column, as_of: dt.date | None = None, horizon: int = 30,
                            rounds: int = 12, weight: float = 20.0) -> DataFrame:
    """How likely each loyalty customer buys within ``horizon`` days after ``as_of``, beside a blind test on the last ones.

    Customers are alike if their last purchase lies equally far back and they bought on as many days of the last 90.  The
    forecast is the share of alike customers who came back, at ``rounds`` earlier dates whose outcome is known; with few of
    them, it leans with ``weight`` on all customers of the same last purchase.  ``token`` names the customer in the result.
    """
    per_day = loyalty_tickets(tickets).groupBy("customer_id", "sale_date").agg(F.count("*").alias("n"))
    end = F.lit(as_of) if as_of else per_day.agg(F.max("sale_date")).scalar()
    checkpoint_dir(tickets.sparkSession)
    customers = (per_day.withColumn("end", end).where("sale_date <= end").groupBy(token.alias("customer_token"), "end")
                 .agg(F.sum("n").alias("tickets"), F.collect_list("sale_date").alias("days")).checkpoint())  # one entry a day at most

    past = F.filter("days", lambda d: d <= F.col("day"))
    seen = (customers.withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(rounds + 1))))
            .withColumn("day", F.date_sub("end", F.col("back") * horizon)).withColumn("past", past).where("size(past) > 0")
            .select("customer_token", "end", "tickets", "days", "back",
                    F.least(F.floor(F.datediff("day", F.array_max("past")) / 15), F.lit(12)).alias("since"),
                    F.least(F.size(F.filter("past", lambda d: d > F.date_sub("day", 90))), F.lit(4)).alias("often"),
                    F.exists("days", lambda d: (d > F.col("day")) & (d <= F.date_add("day", horizon))).alias("returned")))
    outcomes = seen.where("back > 0").groupBy("back", "since", "often").agg(F.count("*").alias("n"), F.count_if("returned").alias("hits"))
    runs = (outcomes.withColumn("run", F.explode(F.array(F.lit(0), F.lit(1))))
            .where(F.col("back").between(F.col("run") + 1, F.col("run") + rounds)))
    cells = runs.groupBy("run", "since", "often").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"))
    everyone, alike = Window.partitionBy("run"), Window.partitionBy("run", "since")
    share = lambda over, prior: (F.sum("hits").over(over) + weight * prior) / (F.sum("n").over(over) + weight)
    chances = (cells.withColumn("all", (F.sum("hits").over(everyone) + 1) / (F.sum("n").over(everyone) + 2))
               .withColumn("near", share(alike, F.col("all")))
               .withColumn("chance", (F.col("hits") + weight * F.col("near")) / (F.col("n") + weight)))
    kinds = chances.select("run", "since", "often", "chance")
    fallback = chances.groupBy("run").agg(F.first("all").alias("all"))
    judged = (seen.where("back <= 1").withColumnRenamed("back", "run")
              .join(F.broadcast(kinds), ["run", "since", "often"], "left").join(F.broadcast(fallback), "run", "left")
              .withColumn("chance", F.coalesce("chance", "all", F.lit(0.5))))
    at = lambda run: F.max(F.when(F.col("run") == run, F.col("chance")))
    last = F.array_max("days")
    return (judged.groupBy("customer_token").agg(F.first(last).alias("last_purchase"), F.first("tickets").alias("tickets"),
                                                 at(0).alias("return_probability"), at(1).alias("test_probability"),
                                                 F.first(last > F.date_sub("end", horizon)).alias("returned")))
