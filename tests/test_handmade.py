"""The star schema on small hand-made feeds, against hand-worked results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import handmade
import pytest

from shelfstar.plans.star import StarSchema


def ts(s):
    return dt.datetime.fromisoformat(s)


@pytest.fixture(scope="module")
def star(spark):
    return StarSchema(spark, handmade.feeds(spark))


def test_item_history(star):
    rows = {r.log_item_id: r for r in star.dim_items_scd.collect()}
    assert set(rows) == {"l1", "l2", "l4", "l6", "l7"}
    assert rows["l1"].product_name == "Crisps"
    assert rows["l1"].record_valid_to == ts("2023-05-08 12:00:00")
    assert rows["l2"].product_base_price == Decimal("2.3800")
    assert rows["l2"].record_valid_to is None
    assert rows["l4"].record_valid_to == ts("2023-05-10 00:00:00")
    assert rows["l6"].product_name == "Nut"
    assert rows["l7"].product_base_price_ex_vat == pytest.approx(2.0)
    assert rows["l1"].product_base_price_ex_vat == pytest.approx(1.0)
    assert rows["l1"].currency == "EUR"


def test_current_catalogue(star):
    assert sorted(r.item_key for r in star.dim_items.collect()) == ["A", "C"]


def test_carry_forward_keeps_unpriced(spark):
    carry = StarSchema(spark, handmade.feeds(spark), missing_price="carry")
    rows = {r.log_item_id: r for r in carry.staging_item_logs.collect()}
    assert rows["l5"].product_base_price == Decimal("1.0700")
    assert rows["l5"].record_valid_to is None
    assert sorted(r.item_key for r in carry.dim_items.collect()) == ["A", "B", "C"]


def test_order_lines(star):
    got = {(r.order_id, r.item_id): (r.item_count, r.product_price, r.discount, r.had_promotion)
           for r in star.fact_order_item.collect()}
    assert got == {
        ("o1", "A"): (2, Decimal("2.3800"), 10, True),
        ("o1", "B"): (1, Decimal("1.0700"), 30, True),
        ("o2", "A"): (1, Decimal("2.3800"), 30, True),
        ("o2", "B"): (1, None, 0, False),
        ("o3", "C"): (1, None, 0, False),
        ("o4", "C"): (3, Decimal("3.2100"), 0, False),
    }


def test_orders_and_customers(star):
    assert star.fact_order.count() == 5
    got = {r.customer_id: (r.first_order_date, r.total_orders, r.is_repeat_customer, r.total_spent)
           for r in star.dim_customer.collect()}
    assert got == {
        "c1": (dt.date(2023, 5, 8), 2, True, Decimal("9.28")),
        "c2": (dt.date(2023, 4, 30), 1, False, Decimal("2.14")),
        "c3": (dt.date(2023, 5, 6), 2, True, Decimal("9.63")),
    }


def test_hash_keys(star):
    ids = {(r.promo_start_date, r.item_key, r.discount_in_percentage): r.promo_id
           for r in star.dim_promotions.collect()}
    assert ids[(dt.date(2023, 5, 8), "A", 10)] == "c1c539c9ad79b0d72e834e36b86e1320"
    line = [r for r in star.fact_order_item.collect() if r.order_id == "o1" and r.item_id == "A"][0]
    assert line.order_item_id == "b5f275a7bacc93960f7aa441309bc818"


def test_calendar(star):
    cal = star.dim_time
    assert cal.count() == 1826
    last = cal.orderBy("calendar_date", ascending=False).first()
    assert last.calendar_date == dt.date(2024, 12, 30)
    sunday = cal.filter("calendar_date = DATE'2023-05-07'").first()
    assert sunday.day_of_week == 0


def test_promotion_overlap_days(star):
    from shelfstar.plans import reports as R

    rows = R.promotion_overlap_days(star.dim_time, star.dim_promotions).collect()
    assert sorted(r.calendar_date.isoformat() for r in rows) == [
        "2023-05-12", "2023-05-13", "2023-05-14"]
    winner = {r.promo_id for r in star.dim_promotions.collect()
              if r.item_key == "A" and r.discount_in_percentage == 30}
    for r in rows:
        assert (r.item_key, r.active_promotions, r.discount_in_percentage) == ("A", 2, 30)
        assert {r.promo_id} == winner


def test_category_price_monthly(star):
    from shelfstar.plans import reports as R

    rows = {r.month.isoformat(): r for r in
            R.category_price_monthly(star.dim_items_scd, "2022-01-01", "2024-12-01").collect()}
    # A and C are priced from May 2023 on; B's only version ends on 10 May.
    assert sorted(rows)[0] == "2023-05-01" and sorted(rows)[-1] == "2024-12-01"
    assert len(rows) == 20
    may = rows["2023-05-01"]
    assert (may.item_category, may.priced_items, may.price_changes) == ("Snacks", 2, 2)
    assert may.avg_list_price == pytest.approx((2.38 + 3.21) / 2)
    june = rows["2023-06-01"]
    assert (june.priced_items, june.price_changes) == (2, 0)


def test_hourly_order_profile(star):
    from shelfstar.plans import reports as R

    got = {r.hour: r.orders for r in R.hourly_order_profile(star.fact_order).collect()}
    assert got == {9: 1, 10: 2, 12: 1, 23: 1}
