"""Build small raw tables from Python rows for hand-computed test cases.

All ids, names and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from storepulse.sources.schemas import SCHEMAS

UTC = dt.timezone.utc


def ts(day: str, hour: int = 12, minute: int = 0) -> dt.datetime:
    d = dt.date.fromisoformat(day)
    return dt.datetime(d.year, d.month, d.day, hour, minute, tzinfo=UTC)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def shop(store_id, fmt="SUPERMERCADO", size=100, opening="2020-01-01", country="AR", name=None):
    return dict(store_id=store_id, store_name=name or f"Store {store_id}", country=country, city="Town",
                format=fmt, size_sqm=size, opening_date=dt.date.fromisoformat(opening) if opening else None,
                region=f"{country}-1")


def product(item_id, category="CAT", vendor_id="PRV0001", cost=1.0):
    return dict(item_id=item_id, item_name=f"Item {item_id}", brand="B", vendor_id=vendor_id, category=category,
                department="D", cost=None if cost is None else money(cost))


def vendor(vendor_id, name="Vendor", shared="true"):
    return dict(vendor_id=vendor_id, vendor_name=name, country="AR", tier="A", is_shared_catalog=shared)


def ticket(tid, day, store="ST1", amount=10, status="COMPLETED", customer=None, loyalty="false", hour=12,
           minute=0, ingested=None, payment="CARD"):
    sold = ts(day, hour, minute)
    return dict(transaction_id=tid, transaction_ts=sold, store_id=store, customer_id=customer, loyalty_card=loyalty,
                status=status, total_amount=money(amount), payment_method=payment,
                ingestion_ts=ingested or sold + dt.timedelta(minutes=5))


def line(tid, n, item, qty=1, price=10, promo=False, ingested=None, day="2024-01-01"):
    return dict(transaction_item_id=f"{tid}-{n:02d}", transaction_id=tid, item_id=item, quantity=qty,
                unit_price=money(price), was_on_promo=promo, ingestion_ts=ingested or ts(day, 12, 6))


def promo(store_id, name="Camp", variant="CONTROL", start="2024-09-01", end="2024-10-12", ptype="EXHIBICION"):
    return dict(store_id=store_id, promo_name=name, promo_type=ptype, variant=variant,
                start_date=dt.date.fromisoformat(start) if start else None,
                end_date=dt.date.fromisoformat(end) if end else None)


def frame(spark, table: str, rows: list[dict]):
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
