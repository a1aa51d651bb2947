"""Permanent keys, exact quantiles and exact intervals.  All rows are made up for the tests."""

import random

import pytest
from builders import frame, product, promo, shop, ticket, ts, vendor
from pyspark.sql import functions as F

from storepulse.functions.stats import t_quantile
from storepulse.operators import experiment, quality, quantiles
from storepulse.plans import keys, star
from storepulse.session import work_dir


def test_ids_with_the_same_hash_get_different_keys_that_never_change(spark):
    folder = work_dir(spark, "test")
    few = lambda natural_id: star.surrogate_key(natural_id) % 7 + 1  # so that many ids share a hash
    ids = lambda names: spark.createDataFrame([(n, None) for n in names], "natural_id string, first_batch date")
    found = lambda: {r.natural_id: r.surrogate_key for r in keys.read_keys(spark, folder, "STORE").collect()}
    keys.give_keys(ids("abc"), folder, "STORE", "", few)
    first = found()
    keys.give_keys(ids("aBcde"), folder, "STORE", "", few)
    second = found()
    assert set(second) == set("abcBde") and len(set(second.values())) == 6 and first.items() <= second.items()
    keys.give_keys(ids("aBcde"), folder, "STORE", "", few)
    assert found() == second and keys.read_keys(spark, folder, "STORE").count() == 6
    taken = keys.exceptions(spark, folder, "")["STORE"]  # all differ from the full hash here
    rows = ids(list(second)).select("natural_id", star.dimension_key("STORE", "natural_id", {"STORE": taken}).alias("key"))
    assert {r.natural_id: r.key for r in rows.collect()} == second


def test_registry_of_all_dimensions(spark):
    tickets = [ticket("A", "2024-03-01", customer="C1", ingested=ts("2024-03-03")), ticket("B", "2024-03-02", "??", customer="C1", status="VOIDED"),
               ticket("C", "2024-03-02", customer=""), ticket("D", "2024-03-02", customer="c1")]
    args = (frame(spark, "pos_tickets", tickets), frame(spark, "shops", [shop("ST1")]), frame(spark, "product_catalog", [product("I", vendor_id="V2"), product("J", vendor_id=None)]),
            frame(spark, "vendor_master", [vendor("V1")]), work_dir(spark, "test"), "salt")
    rows = sorted((r.dimension, r.natural_id, str(r.first_batch), r.surrogate_key) for r in keys.refresh_keys(*args).collect())
    assert [r[:3] for r in rows] == [("CUSTOMER", "C1", "2024-03-02"), ("CUSTOMER", "c1", "2024-03-02"), ("PRODUCT", "I", "None"), ("PRODUCT", "J", "None"),
                                     ("STORE", "ST1", "None"), ("VENDOR", "V1", "None"), ("VENDOR", "V2", "None")]
    assert all(r[3] > 0 for r in rows) and keys.exceptions(spark, args[4], "salt") == {"STORE": {}, "PRODUCT": {}, "VENDOR": {}, "CUSTOMER": {}}
    assert sorted((r.dimension, r.natural_id, str(r.first_batch), r.surrogate_key) for r in keys.refresh_keys(*args).collect()) == rows
    dim = {r.customer_key for r in star.dim_customer(args[0], "salt").collect()}
    assert {r[3] for r in rows[:2]} | {-1} == dim
    vendors = {r.vendor_id: (r.vendor_key, r.vendor_name, r.is_known, r.is_shared_catalog) for r in star.dim_vendor(args[3], args[2]).collect()}
    assert vendors["UNKNOWN"] == (-1, "VENDOR_NO_ENCONTRADO", False, False) and set(vendors) == {"V1", "V2", "UNKNOWN"}


@pytest.mark.parametrize("few", [1, 10_000])
def test_quantiles_equal_those_of_all_values(spark, monkeypatch, few):
    monkeypatch.setattr(quantiles, "FEW", few)
    monkeypatch.setattr(quantiles, "PARTS", 7)
    rng = random.Random(1)
    values = [round(rng.lognormvariate(3, 2), 2) for _ in range(500)] + [5.0] * 200 + [-3.0, None]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    for share in (0.0, 0.25, 0.5, 0.999, 1.0):
        assert quantiles.exact_quantile(rows, "v", share) == pytest.approx(rows.agg(F.percentile("v", share)).first()[0], rel=1e-12)
    assert quantiles.exact_quantile(rows.limit(0), "v", 0.5) is None
    assert quality.dq_ticket_outliers(frame(spark, "pos_tickets", [])).count() == 0


def test_exact_confidence_interval(spark):
    for p, df, value in ((0.975, 1, 12.7062), (0.975, 4, 2.7764), (0.975, 30, 2.0423), (0.95, 10, 1.8125), (0.995, 120, 2.6174), (0.5, 3, 0)):
        assert t_quantile(p, df) == pytest.approx(value, abs=1e-4)
    stores = {"T1": 60, "T2": 180, "T3": 120, "C1": 60, "C2": 120}
    promos = frame(spark, "promo_assignments", [promo(s, "P", "TREATMENT" if s[0] == "T" else "CONTROL") for s in stores])
    tickets = frame(spark, "pos_tickets", [ticket(s, "2024-09-10", s, amount=a) for s, a in stores.items()]
                    + [ticket("OLD", "2024-08-31", "T1"), ticket("VOID", "2024-09-10", "T1", status="VOIDED")])
    test = lambda **more: experiment.ab_welch(tickets, experiment.ab_assignment(promos, "P"), **more).first()
    r = test()  # weekly 10, 30 and 20 against 10 and 20
    se = (100 / 3 + 50 / 2) ** 0.5
    assert (r.mean_treatment, r.mean_control, r.diff, r.lift) == pytest.approx((20, 15, 5, 1 / 3)) and r.t == pytest.approx(5 / se)
    assert r.df == pytest.approx((100 / 3 + 25) ** 2 / ((100 / 3) ** 2 / 2 + 25 ** 2 / 1)) and r.ci_high == pytest.approx(5 + 2 * se)
    assert test(confidence=0.9).ci_high == pytest.approx(5 + t_quantile(0.95, r.df) * se)
