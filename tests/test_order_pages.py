"""Paged order histories: line filters, header totals and end-date bounds."""

import collections
import datetime as dt

import pytest

from bazaar.operators import order_pages, orders, sellers
from bazaar.schemas import ORDER_HEADERS, ORDER_ITEMS
from tests.helpers import assert_same, duck

UTC = dt.timezone.utc


def _tables(spark):
    # Made-up members, products and orders for the test.
    members = spark.createDataFrame(
        [(1, "Marie Buyer", "1 Rue"), (2, "Seller Two", "2 Ave")], "id long, full_name string, address string")
    products = spark.createDataFrame([(10, "Desk lamp"), (11, "Chair")], "id long, name string")
    headers = spark.createDataFrame(
        [(100, 1, dt.datetime(2022, 12, 31, 12, tzinfo=UTC), 900, False),
         (101, 1, dt.datetime(2022, 12, 30, 9, tzinfo=UTC), 50, True)],
        "id long, buyer_id long, created_at timestamp, total_cents long, fulfilled boolean")
    items = spark.createDataFrame(
        [(1000, 100, 10, 2, 3, 200, None), (1001, 100, 11, 2, 1, 500, None),
         (1002, 101, 10, 2, 1, 50, dt.datetime(2023, 1, 2, tzinfo=UTC))],
        "id long, order_id long, product_id long, seller_id long, quantity int, unit_price_cents long, "
        "fulfilled_at timestamp")
    return members, products, headers, items


def test_buyer_history_filters_lines_and_keeps_header_total(spark):
    members, products, headers, items = _tables(spark)
    flt = orders.PurchaseFilter(item_query="lamp", end=dt.date(2022, 12, 31))
    rows = {r.order_id: r for r in orders.purchase_history(headers, items, products, members, flt).collect()}
    assert set(rows) == {100, 101}
    assert rows[100].item_count == 1 and rows[100].total_cents == 900 and rows[100].position == 1
    assert [ln.line_id for ln in rows[100].lines] == [1000]
    counts = {r.user_id: (r.order_count, r.pages)
              for r in orders.purchase_page_counts(members, headers, items, products, flt).collect()}
    assert counts == {1: (2, 1), 2: (0, 1)}


def test_seller_page_excludes_noon_of_end_day(spark):
    members, products, headers, items = _tables(spark)
    flt = sellers.SellerOrderFilter(item_query="lamp", buyer_name="ri", end=dt.date(2022, 12, 31))
    rows = sellers.seller_orders(items, headers, products, members, flt).collect()
    assert [(r.order_id, r.item_count, r.order_count, r.buyer_name) for r in rows] == [(101, 1, 1, "Marie Buyer")]
    everything = sellers.seller_orders(items, headers, products, members, sellers.SellerOrderFilter()).collect()
    top = {r.order_id: r for r in everything}
    assert top[100].item_count == 4 and top[100].position == 1 and not top[100].lines_fulfilled
    assert [ln.line_id for ln in top[100].lines] == [1000, 1001]


def test_order_detail_totals(spark):
    members, products, headers, items = _tables(spark)
    extra = spark.createDataFrame([(102, None, dt.datetime(2023, 1, 1, tzinfo=UTC), 500, False)],
                                  "id long, buyer_id long, created_at timestamp, total_cents long, fulfilled boolean")
    rows = {r.order_id: r for r in orders.order_detail(headers.unionByName(extra), items, products, members).collect()}
    assert rows[102].total_cents == 500 and rows[102].lines == [] and rows[102].buyer_name is None
    assert rows[100].total_cents == 1100 and rows[100].header_total_cents == 900
    assert [ln.seller_name for ln in rows[100].lines] == ["Seller Two", "Seller Two"]


def test_date_parameters():
    from bazaar.functions.dates import parse_filter_time
    assert parse_filter_time("2024-03-01") == dt.datetime(2024, 3, 1, tzinfo=UTC)
    assert parse_filter_time(" 2024-03-01T09:30 ") == dt.datetime(2024, 3, 1, 9, 30, tzinfo=UTC)
    assert parse_filter_time("03/01/2024") is None and parse_filter_time(None) is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_served_pages_match_reference_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    assert assert_same(order_pages.serve_order_pages_job(spark, root), duck(root), order_pages.SERVE_ORDER_PAGES_SQL) > 100


def test_pages_by_time_of_day(spark):
    """Made-up orders, one an hour; member 1 buys, member 2 sells and owns the first line of each."""
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    hour = lambda h: start + dt.timedelta(hours=h)
    headers = spark.createDataFrame([(i, 1, hour(i), 100, False) for i in range(1, 13)], ORDER_HEADERS)
    items = spark.createDataFrame([(10 * i + k, i, 7, 2 + k, 3, 50, None) for i in range(1, 13) for k in (0, 1)] + [(999, 12, 8, 2, 1, 1, None)], ORDER_ITEMS)
    products = spark.createDataFrame([(7, "lamp")], "id long, name string")
    wanted = spark.createDataFrame([
        (1, "buyer", 1, 3, None, None), (2, "buyer", 1, 9, None, None), (3, "seller", 2, 4, None, None), (4, "buyer", 1, 1, hour(2), hour(6)),
        (5, "seller", 2, 1, hour(2), hour(6)), (6, "buyer", 5, 1, None, None), (7, "buyer", None, 1, None, None), (8, "buyer", 1, 1, hour(6), hour(2))],
        "seq long, view string, member_id long, page long, since timestamp, until timestamp")
    found = collections.defaultdict(list)
    for r in sorted(order_pages.order_pages(wanted, headers, items, products).collect(), key=lambda r: (r.seq, r.position)):
        found[r.seq, r.page, r.page_count].append((r.order_id, r.item_count, len(r.lines)))
    assert found == {(1, 3, 3): [(2, 2, 2), (1, 2, 2)], (2, 3, 3): [(2, 2, 2), (1, 2, 2)], (4, 1, 1): [(i, 2, 2) for i in (5, 4, 3, 2)],
                     (5, 1, 1): [(i, 3, 1) for i in (6, 5, 4, 3, 2)]}
