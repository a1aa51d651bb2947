"""What stores lack: items that sell at comparable stores, and stock that a nearby store can spare."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import money_sum, ratio
from .base import item_sales, latest_tickets, master, products_side


def assortment_gaps(tickets: DataFrame, lines: DataFrame, shops: DataFrame, products: DataFrame, months: int = 3,
                    share: float = 0.5) -> DataFrame:
    """Items that at least ``share`` of a store's peers sold in the last ``months``, but the store did not.

    Peers are the other selling stores of the same country and format.  The expected sales give the item the weight in the
    store's sales that it has in those of the peers.  Only items that are common in a group of stores are paired with its
    stores, so the pairs looked at stay in proportion to the pairs sold.
    """
    end = latest_tickets(tickets).agg(F.max("sale_date")).scalar()
    recent = F.col("sale_date") >= F.date_add(F.add_months(end, -months), 1)
    pairs = (item_sales(tickets, lines, products, ("store_id", "sale_date"), shops)
             .groupBy("store_id", "item_id", "category")
             .agg(F.max(recent).alias("sells"), money_sum(F.when(recent, F.col("gmv"))).alias("gmv"),
                  F.max(F.when(~recent, F.col("sale_date"))).alias("last_sale")))
    group = ["country", "format"]
    selling = pairs.where("sells").join(master(shops.select("store_id", *group), "shops"), "store_id")
    of_group = Window.partitionBy(*group)
    stores = (selling.groupBy("store_id", *group).agg(money_sum("gmv").alias("store_gmv"))
              .withColumn("peers", F.count("*").over(of_group) - 1)
              .withColumn("peers_gmv", F.sum("store_gmv").over(of_group) - F.col("store_gmv")))
    common = (selling.groupBy(*group, "item_id", "category")
              .agg(F.count("*").alias("peers_selling"), money_sum("gmv").alias("item_gmv")))
    expected = ratio(F.col("store_gmv").cast("double") * F.col("item_gmv").cast("double"), "peers_gmv")
    return (common.join(master(stores, "shops"), group).where(F.col("peers_selling") >= F.col("peers") * share)
            .join(pairs.select("store_id", "item_id", "sells", "last_sale"), ["store_id", "item_id"], "left")
            .where("sells is null or not sells")
            .select("store_id", "item_id", "category", "peers", "peers_selling", expected.alias("expected_gmv"), "last_sale"))


def stock_transfer_plan(tickets: DataFrame, lines: DataFrame, shops: DataFrame, products: DataFrame, inventory: DataFrame,
                        days: int = 28) -> DataFrame:
    """Units to move within each region from stores with more than their demand to stores that ran out.

    Needed and spare units of an item stand in two lines, largest store first, and meet place by place.  Each store starts
    at a place in its line; between two such places the giving and the taking store stay the same.  One sorted pass over the
    places therefore finds all transfers without pairing stores with each other.
    """
    sold = item_sales(tickets, lines, products, ("store_id", "sale_date"), shops)
    end = sold.agg(F.max("sale_date")).scalar()
    demand = (sold.where(F.col("sale_date") > F.date_sub(end, days)).groupBy("store_id", "item_id")
              .agg(F.sum("quantity").alias("sold")))
    stock = (inventory.where(F.col("on_hand").isNotNull() & (F.col("snapshot_date") <= end)).groupBy("store_id", "item_id")
             .agg(F.greatest(F.max_by("on_hand", "snapshot_date"), F.lit(0)).alias("stock"))
             .join(master(shops.select("store_id", "region"), "shops"), "store_id")
             .join(products_side(products.select("item_id")), "item_id", "left_semi"))
    line = ["region", "item_id"]
    queue = Window.partitionBy(*line, "gives").orderBy(F.col("n").desc(), "store_id").rowsBetween(Window.unboundedPreceding, -1)
    stores = (stock.join(demand, ["store_id", "item_id"], "left")
              .withColumn("wanted", F.greatest(F.coalesce("sold", F.lit(0)), F.lit(0)))
              .withColumn("gives", F.col("stock") > 0)
              .withColumn("n", F.when(F.col("gives"), F.col("stock") - F.col("wanted")).otherwise(F.col("wanted"))).where("n > 0")
              .withColumn("place", F.coalesce(F.sum("n").over(queue), F.lit(0))))
    units = lambda side: F.coalesce(F.sum(F.when(side, F.col("n"))), F.lit(0))
    name = lambda side: F.max(F.when(side, F.col("store_id")))
    whole, so_far = Window.partitionBy(*line), Window.partitionBy(*line).orderBy("place")
    here = (stores.groupBy(*line, "place")
            .agg(name(F.col("gives")).alias("giver"), name(~F.col("gives")).alias("taker"),
                 units(F.col("gives")).alias("spare"), units(~F.col("gives")).alias("needed"))
            .withColumn("moved", F.least(F.sum("spare").over(whole), F.sum("needed").over(whole)))
            .withColumn("next", F.least(F.coalesce(F.lead("place").over(so_far), "moved"), "moved")))
    return (here.select(*line, F.last("giver", True).over(so_far).alias("from_store"), F.last("taker", True).over(so_far).alias("to_store"),
                        (F.col("next") - F.col("place")).alias("units"))
            .where("units > 0").select("region", "item_id", "from_store", "to_store", "units"))
