"""A hand-sized feed set with the awkward rows, read from CSV.

Clients: 1 wins on baskets at hour 9 though hour 18 has more products; 2 ties
on baskets and wins on products at hour 20; 3 ties on both and takes the
earliest hour, and its empty order 8 still counts; 4 has a single order and
no recency; 5 has orders but no lines. Order 77 is unknown, product 99 is
unknown, product 4's name holds a comma and doubled quotes, product 5 names
an aisle and department that do not exist, product 6 never sells.
"""

from __future__ import annotations


import pytest
from pyspark.sql import functions as F

from basketry.operators import clients as C
from basketry.operators import curation as T
from basketry.operators import reports as R
from basketry.sources.raw import MissingColumnError, load_raw_tables

FILES = {
    "shop_orders": """order_id,user_id,order_dow,order_hour_of_day,days_since_prior_order
1,1,0,9,
2,1,1,9,8
3,1,0,18,6
4,2,2,10,
5,2,2,20,28
6,3,6,15,
7,3,5,8,6
8,3,3,12,5
9,4,4,11,
10,5,0,7,
11,5,2,7,2
10,5,0,7,
""",
    "order_lines_prior": """order_id,product_id
1,1
1,2
2,1
2,2
4,1
6,2
6,2
7,1
7,99
9,3
77,1
""",
    "order_lines_train": """order_id,product_id
3,1
3,2
3,3
3,4
3,5
5,1
5,3
""",
    "products": '''product_id,product_name,aisle_id,department_id
1,Apple,1,1
2,Milk,2,2
3,Pear,1,1
4,"Tray 9"" Round, Blue",3,3
5,Jalapeño Dip,9,9
6,Kefir,2,2
2,Milk,2,2
''',
    "aisles": """aisle_id,aisle
1,fruit
2,milk
3,kitchen
""",
    "departments": """department_id,department
1,produce
2,dairy
3,home
""",
}


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("edge")
    for name, text in FILES.items():
        (folder / f"{name}.csv").write_text(text, encoding="utf-8")
    return load_raw_tables(spark, str(folder), fmt="csv")


def test_client_profile(raw):
    orders, prior, train = raw["shop_orders"], raw["order_lines_prior"], raw["order_lines_train"]
    got = {r["client"]: tuple(r)[1:] for r in
           C.client_profile(orders, prior, train).collect()}
    assert got == {
        1: (7.0, 3, 9, 7, 2, 0, 0, 0, 0, 0, 9),
        2: (28.0, 2, 3, 0, 0, 3, 0, 0, 0, 0, 20),
        3: (5.5, 3, 4, 0, 0, 0, 0, 0, 2, 2, 8),
        5: (2.0, 2, None, None, None, None, None, None, None, None, None),
    }


def test_lines_keep_unknown_orders(raw):
    lines = T.basket_lines(raw["order_lines_prior"], raw["order_lines_train"], raw["shop_orders"])
    assert lines.count() == 18
    unknown = lines.where(F.col("basket_id") == 77).collect()
    assert [(r["product_id"], r["client_id"]) for r in unknown] == [(1, None)]


def test_catalog_and_category_purchases(raw):
    cat = T.product_catalog(raw["products"], raw["aisles"], raw["departments"])
    rows = {r["product_id"]: (r["product_name"], r["category"], r["department"])
            for r in cat.collect()}
    assert cat.count() == 6
    assert rows[4] == ('Tray 9" Round, Blue', "kitchen", "home")
    assert rows[5] == ("Jalapeño Dip", None, None)
    purchases = R.product_purchases(raw["order_lines_prior"], raw["order_lines_train"])
    assert 6 not in {r["product_id"] for r in purchases.collect()}
    by_cat = {r["category"]: r["purchases_by_category"]
              for r in R.purchases_by(purchases, cat, "category").collect()}
    assert by_cat == {"fruit": 10, "milk": 5, None: 2, "kitchen": 1}


def test_missing_required_column(spark, tmp_path):
    for name, text in FILES.items():
        if name == "shop_orders":
            text = "\n".join(",".join(line.split(",")[:4]) for line in text.splitlines())
        (tmp_path / f"{name}.csv").write_text(text, encoding="utf-8")
    with pytest.raises(MissingColumnError, match="days_since_prior_order"):
        load_raw_tables(spark, str(tmp_path), fmt="csv")


def test_csv_scan_casts_by_name(spark, tmp_path):
    from basketry.sources.raw import csv_scan
    (tmp_path / "p.csv").write_text(
        'name,id\n"Tray 9"" Round, Blue",4\nKefir,6\n', encoding="utf-8")
    typed = csv_scan(spark, str(tmp_path / "p.csv"), "id bigint, name string")
    assert typed.dtypes == [("id", "bigint"), ("name", "string")]
    assert sorted(typed.collect()) == [(4, 'Tray 9" Round, Blue'), (6, "Kefir")]
    priced = csv_scan(spark, str(tmp_path / "p.csv"), "id decimal(10,2), name string")
    assert priced.dtypes == [("id", "decimal(10,2)"), ("name", "string")]
    inferred = csv_scan(spark, str(tmp_path / "p.csv"))
    assert dict(inferred.dtypes)["id"] == "int"
