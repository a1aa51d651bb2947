"""What became of sales: undone tickets, visitors who did not buy, and the causes of stock gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import money_sum, month_start, ratio, utc_date
from ..functions.dates import utc_hour_start
from ..functions.exprs import money
from .base import COMPLETED, kept_lines, kept_tickets, latest_tickets, master, products_side
from .sales import per_sqm

LOSSES = {"cancelled_gmv": "CANCELLED", "voided_gmv": "VOIDED", "returned_gmv": "RETURNED"}


def net_sales_quality(tickets: DataFrame, shops: DataFrame) -> DataFrame:
    """Net, cancelled, voided and returned GMV per store and month, and sales undone after they had been completed.

    One aggregation per ticket, combined before the shuffle, finds both its
    newest row and its newest completed one.
    """
    sold_at = F.when(F.col("status") == COMPLETED, F.col("ingestion_ts"))
    final = (tickets.groupBy("transaction_id")
             .agg(F.max_by(F.struct("transaction_ts", "store_id", "status", "total_amount"), "ingestion_ts").alias("row"),
                  F.max_by("total_amount", sold_at).alias("sold_amount"), F.max(sold_at).alias("sold_at"))
             .select("row.*", "sold_amount", "sold_at"))
    undone = F.col("status").isin(*LOSSES.values()) & F.col("sold_at").isNotNull()
    total = lambda condition, amount="total_amount": money(F.coalesce(money_sum(F.when(condition, F.col(amount))), F.lit(0)))
    losses = F.col("cancelled_gmv") + F.col("voided_gmv") + F.col("returned_gmv")
    return (final.join(master(shops.select("store_id"), "shops"), "store_id")
            .groupBy("store_id", month_start(utc_date("transaction_ts")).alias("month"))
            .agg(total(F.col("status") == COMPLETED).alias("net_gmv"),
                 *[total(F.col("status") == status).alias(name) for name, status in LOSSES.items()],
                 F.count_if(undone).alias("undone_tickets"), total(undone, "sold_amount").alias("undone_gmv"))
            .select("store_id", "month", "net_gmv", *LOSSES, ratio(losses, losses + F.col("net_gmv")).alias("loss_rate"),
                    "undone_tickets", "undone_gmv"))


def store_traffic_conversion(tickets: DataFrame, shops: DataFrame, footfall: DataFrame, months: int = 3) -> DataFrame:
    """Visitors per m2 and tickets per visitor of each counted store, and which of them is below its peers' median.

    Hours in which any counter of a store failed are left out on both sides.
    """
    sales = (latest_tickets(tickets).groupBy("store_id", utc_hour_start("transaction_ts").alias("hour_start"))
             .agg(F.count_if(F.col("status") == COMPLETED).alias("tickets")))
    end = sales.agg(F.max(utc_date("hour_start"))).scalar()
    in_window = utc_date("hour_start").between(F.date_add(F.add_months(end, -months), 1), end)
    visits = (footfall.where(in_window).groupBy("store_id", "hour_start")
              .agg(F.sum("visitors").alias("visitors"), F.count_if(F.col("visitors").isNull()).alias("failed")))
    working = F.coalesce("failed", F.lit(0)) == 0
    total = lambda c: F.coalesce(F.sum(F.when(working, F.col(c))), F.lit(0)).alias(c)
    cell = Window.partitionBy("country", "format")
    low = lambda c: F.col(c) < F.percentile(c, 0.5).over(cell)
    return (visits.join(sales.where(in_window), ["store_id", "hour_start"], "full")
            .groupBy("store_id").agg(total("visitors"), total("tickets"), F.count("failed").alias("counted")).where("counted > 0")
            .join(master(shops.select("store_id", "country", "format", "size_sqm"), "shops"), "store_id")
            .withColumn("visitors_per_sqm", per_sqm("visitors")).withColumn("conversion", ratio("tickets", "visitors"))
            .withColumn("few", low("visitors_per_sqm")).withColumn("unsold", low("conversion"))
            .withColumn("problem", F.expr("case when few is null or unsold is null then null when few and unsold then 'BOTH' "
                                          "when few then 'TRAFFIC' when unsold then 'CONVERSION' else 'NONE' end"))
            .select("store_id", "country", "format", "visitors", "tickets", "visitors_per_sqm", "conversion", "problem"))


def stock_gap_causes(gaps: DataFrame, inventory: DataFrame, calendar: DataFrame) -> DataFrame:
    """For each stock gap, its open days with empty and unknown stock, the likely cause and the confirmed loss.

    A stock figure holds until the pair's next one, so gaps meet periods of
    equal stock instead of single days.  Closed days are few for each store.
    """
    closed = (calendar.where("opens_at is null or closes_at is null").groupBy("store_id")
              .agg(F.collect_set("calendar_date").alias("closed")))
    after = F.lead("snapshot_date").over(Window.partitionBy("store_id", "item_id").orderBy("snapshot_date"))
    stock = (inventory.where("on_hand is not null")
             .select("store_id", "item_id", "on_hand", F.col("snapshot_date").alias("since"), after.alias("until")))

    def open_days(first: Column, last: Column) -> Column:
        shut = F.filter(F.coalesce("closed", F.array().cast("array<date>")), lambda day: day.between(first, last))
        return F.greatest(F.datediff(last, first) + 1 - F.size(shut), F.lit(0))

    gap = ["store_id", "item_id", "gap_start", "gap_end", "avg_daily_gmv", "lost_gmv"]
    held = open_days(F.greatest("since", "gap_start"), F.least(F.date_sub("until", 1), "gap_end"))
    meets = F.expr("g.store_id = s.store_id and g.item_id = s.item_id and since <= gap_end and (until is null or until > gap_start)")
    cause = F.expr("case when open_days = 0 then 'CLOSED' when empty_days > 0 then 'STOCK_OUT' "
                   "when unknown_days > 0 then 'UNKNOWN' else 'SLOW_SELLER' end")
    return (gaps.select(*gap).join(master(closed, "shops"), "store_id", "left")
            .withColumn("open_days", open_days(F.col("gap_start"), F.col("gap_end"))).alias("g")
            .join(stock.alias("s"), meets, "left")
            .select(*[f"g.{c}" for c in gap], "open_days", "on_hand", F.when(F.col("since").isNotNull(), held).alias("held"))
            .groupBy(*gap, "open_days")
            .agg(F.coalesce(F.sum(F.when(F.col("on_hand") <= 0, F.col("held"))), F.lit(0)).cast("int").alias("empty_days"),
                 F.coalesce(F.sum("held"), F.lit(0)).alias("known_days"))
            .withColumn("unknown_days", (F.col("open_days") - F.col("known_days")).cast("int"))
            .select("store_id", "item_id", "gap_start", "gap_end", "open_days", "empty_days", "unknown_days", cause.alias("cause"),
                    "lost_gmv", (F.col("avg_daily_gmv") * F.col("empty_days")).alias("confirmed_lost_gmv")))


def basket_affinity(tickets: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Items that share baskets: how often, how surely one follows the other, and how far beyond chance."""
    sold = kept_lines(lines).where("quantity > 0").join(products_side(products.select("item_id")), "item_id", "left_semi")
    baskets = (sold.select("transaction_id", "item_id").join(kept_tickets(tickets).select("transaction_id"), "transaction_id")
               .groupBy("transaction_id").agg(F.sort_array(F.collect_set("item_id")).alias("items")))
    per_item = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    pairs = (baskets.select("items", F.posexplode("items").alias("at", "item_a"))
             .select("item_a", F.explode(F.expr("slice(items, at + 2, size(items))")).alias("item_b"))
             .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("baskets_both")))
    n = baskets.agg(F.count(F.lit(1))).scalar()
    both = F.col("baskets_both").cast("double")
    return (pairs.join(per_item.select(F.col("item").alias("item_a"), F.col("n").alias("baskets_a")), "item_a")
            .join(per_item.select(F.col("item").alias("item_b"), F.col("n").alias("baskets_b")), "item_b")
            .select("item_a", "item_b", "baskets_both", "baskets_a", "baskets_b", (both / n).alias("support"),
                    (both / F.col("baskets_a")).alias("confidence_ab"), (both / F.col("baskets_b")).alias("confidence_ba"),
                    (both * n / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift")))
