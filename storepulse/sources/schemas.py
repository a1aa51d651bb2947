"""Declared schemas of the raw tables as the chain's exports deliver them.

Schemas are fixed by convention and never inferred.  Flags that arrive as raw
text (``loyalty_card``, ``is_shared_catalog``, ``variant``) stay text here;
the operators parse them where the meaning is defined.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

SHOPS = T.StructType([
    T.StructField("store_id", T.StringType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("size_sqm", T.IntegerType()),
    T.StructField("opening_date", T.DateType()),
    T.StructField("region", T.StringType()),
])

VENDOR_MASTER = T.StructType([
    T.StructField("vendor_id", T.StringType()),
    T.StructField("vendor_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("tier", T.StringType()),
    T.StructField("is_shared_catalog", T.StringType()),
])

PROMO_ASSIGNMENTS = T.StructType([
    T.StructField("store_id", T.StringType()),
    T.StructField("promo_name", T.StringType()),
    T.StructField("promo_type", T.StringType()),
    T.StructField("variant", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
])

PRODUCT_CATALOG = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("vendor_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("cost", MONEY),
])

POS_TICKETS = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("transaction_ts", T.TimestampType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("loyalty_card", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("total_amount", MONEY),
    T.StructField("payment_method", T.StringType()),
    T.StructField("ingestion_ts", T.TimestampType()),
])

POS_TICKET_LINES = T.StructType([
    T.StructField("transaction_item_id", T.StringType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("unit_price", MONEY),
    T.StructField("was_on_promo", T.BooleanType()),
    T.StructField("ingestion_ts", T.TimestampType()),
])

STORE_CALENDAR = T.StructType([
    T.StructField("store_id", T.StringType()),
    T.StructField("calendar_date", T.DateType()),
    T.StructField("opens_at", T.TimestampType()),
    T.StructField("closes_at", T.TimestampType()),
])

INVENTORY_SNAPSHOTS = T.StructType([
    T.StructField("store_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("on_hand", T.LongType()),
])

FOOTFALL = T.StructType([
    T.StructField("store_id", T.StringType()),
    T.StructField("counter_id", T.StringType()),
    T.StructField("hour_start", T.TimestampType()),
    T.StructField("visitors", T.LongType()),
])

SCHEMAS = {
    "store_calendar": STORE_CALENDAR,
    "inventory_snapshots": INVENTORY_SNAPSHOTS,
    "footfall": FOOTFALL,
    "shops": SHOPS,
    "vendor_master": VENDOR_MASTER,
    "promo_assignments": PROMO_ASSIGNMENTS,
    "product_catalog": PRODUCT_CATALOG,
    "pos_tickets": POS_TICKETS,
    "pos_ticket_lines": POS_TICKET_LINES,
}

# Masters with a fixed, small row count: safe to broadcast once the bound is checked.
MASTER_ROW_BOUND = {
    "shops": 100_000,
    "vendor_master": 1_000_000,
    "promo_assignments": 1_000_000,
}
