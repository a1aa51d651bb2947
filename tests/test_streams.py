"""Streams over landing folders that fill up bit by bit.  All rows are made up for the tests."""

import datetime as dt

from builders import UTC, frame, shop, ticket, ts

from storepulse.session import work_dir
from storepulse.streaming import feed, silence


def land(spark, folder, table, *rows):
    frame(spark, table, list(rows)).coalesce(1).write.mode("append").parquet(f"{folder}/{table}")


def test_silent_stores_are_reported_while_they_are_silent(spark):
    landing, folder = work_dir(spark, "landing"), work_dir(spark, "test")
    shops = frame(spark, "shops", [shop("BUSY"), shop("STOPS"), shop("NEVER"), shop("SHUT")])
    day = dt.date(2024, 3, 11)
    calendar = frame(spark, "store_calendar", [
        dict(store_id=s, calendar_date=d, opens_at=ts(str(d), 8), closes_at=ts(str(d), 20))
        for s in ("BUSY", "STOPS", "NEVER") for d in (day - dt.timedelta(7), day)] + [dict(store_id="SHUT", calendar_date=day)])
    sent = lambda store, hour, minute=0, d=day: ticket(f"{store}{hour}{minute}", str(d), store, hour=hour, minute=minute,
                                                       ingested=ts(str(d), hour, minute))
    run = lambda to=folder: {(r.store_id, at(r.silent_from)): tuple(map(at, (r.last_sale_ts, r.warning_ts, r.critical_ts, r.ended_ts)))
                             for r in silence.watch_stores(spark, f"{landing}/pos_tickets", shops, calendar, to, files_per_batch=1).collect()
                             if r.calendar_date == day}
    at = lambda x: x and x.astimezone(UTC).strftime("%H:%M")
    land(spark, landing, "pos_tickets", *[sent("STOPS", h, d=day - dt.timedelta(7)) for h in range(8, 20)])  # a week before
    land(spark, landing, "pos_tickets", sent("BUSY", 8), sent("STOPS", 8, 30), sent("BUSY", 9), sent("BUSY", 9, 40))
    assert run() == {("NEVER", "08:00"): (None, "09:30", None, None)}
    land(spark, landing, "pos_tickets", sent("BUSY", 10, 5))
    assert ("STOPS", "08:30") in run()  # raised by another store's arrival
    land(spark, landing, "pos_tickets", sent("BUSY", 10, 45))
    assert run()["STOPS", "08:30"] == ("08:30", "10:00", "10:30", None)
    land(spark, landing, "pos_tickets", sent("STOPS", 11), sent("BUSY", 11, 20))
    found = run()
    assert found == {("NEVER", "08:00"): (None, "09:30", None, None), ("STOPS", "08:30"): ("08:30", "10:00", "10:30", "11:00")}
    assert run() == found == run(work_dir(spark, "test"))
    events = spark.read.parquet(f"{folder}/alerts")
    assert events.groupBy("store_id", "silent_from", "event").count().where("count > 1").count() == 0


def test_hourly_totals_count_the_first_completed_arrival(spark):
    """Whether it comes first or last in its file, or only in a later file."""
    landing, folder = work_dir(spark, "landing"), work_dir(spark, "test")
    at = lambda hour: ts("2024-03-01", hour)
    row = lambda key, amount, arrived, **more: ticket(key, "2024-03-01", amount=amount, hour=9, minute=30, ingested=at(arrived), **more)
    run = lambda to: [(r.store_id, r.hour_start.astimezone(UTC).hour, float(r.gmv), r.tickets) for r in feed.stream_store_hourly_gmv(
        spark, f"{landing}/pos_tickets", f"{to}/updates", f"{to}/checkpoint").collect()]
    land(spark, landing, "pos_tickets", row("A", 1, 10), row("A", 2, 11), row("B", 20, 11), row("B", 10, 10), row("C", 5, 8, status="VOIDED"), row("C", 100, 12))
    assert run(folder) == [("ST1", 9, 111, 3)]
    land(spark, landing, "pos_tickets", row("C", 200, 9), row("A", 9, 20))
    assert run(folder) == [("ST1", 9, 211, 3)] == run(work_dir(spark, "test"))
