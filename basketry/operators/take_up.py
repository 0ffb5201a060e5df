"""In which order clients take up product categories.

Each client is reduced to the order in which the categories came. Sequences are
searched and counted in blocks of clients (:mod:`basketry.operators.patterns`), so no table
of clients and the sequences that fit them is ever made.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.lineage import materialize
from basketry.operators.patterns import frequent_patterns
from basketry.sources.raw import distinct_orders


def first_purchases(orders: DataFrame, prior: DataFrame, train: DataFrame, catalog: DataFrame) -> DataFrame:
    """(client, category, first_order): the order, as (placed_at, order_id), in which a client took up a category.

    A number stands for a category's name while lines are shuffled: once to their orders
    and once, as first orders, to their clients.
    """
    named = catalog.where("category IS NOT NULL").select("product_id", "category")
    numbers = materialize(named.select("category").distinct().withColumn("number", F.monotonically_increasing_id()))
    # Saved, so that Spark knows its size and broadcasts it only while it is small.
    numbered = materialize(named.join(numbers, "category").select("product_id", "number"))
    placed = distinct_orders(orders, ("order_id", "user_id", "placed_at")).where("user_id IS NOT NULL")
    lines = prior.select("order_id", "product_id").unionByName(train.select("order_id", "product_id"))
    return (lines.join(numbered, "product_id").select("order_id", "number")
            .join(placed.hint("shuffle_hash"), "order_id")
            .groupBy(F.col("user_id").alias("client"), "number").agg(F.min(F.struct("placed_at", "order_id")).alias("first_order"))
            .join(numbers, "number").select("client", "category", "first_order"))


def take_up_sequences(firsts: DataFrame, share: float = 0.1) -> DataFrame:
    """(categories, clients, share): sequences of categories that at least ``ceil(share * N)`` of N clients took up.

    Each category of a sequence was taken up in a later order than the one before
    it. ``firsts`` is the table of :func:`first_purchases`, saved, as it is read twice.
    """
    clients = firsts.select("client").distinct().count()
    least = math.ceil(float(share) * clients)
    names = [r["category"] for r in firsts.groupBy("category").count().where(F.col("count") >= least).orderBy("category").collect()]
    if not names:
        return firsts.sparkSession.createDataFrame([], "categories array<string>, clients long, share double")
    # Sequences hold the categories' numbers, since names may be long.
    named = F.array(*[F.lit(n) for n in names])
    number = F.array_position(named, F.col("category")).cast("int")
    place = F.rank().over(Window.partitionBy("client").orderBy("first_order"))
    steps = firsts.withColumn("category", number).where("category > 0").withColumn("place", place).groupBy("client").agg(
        F.collect_list(F.struct("category", "place")).alias("steps"))
    rows = steps.select(F.lit(0).alias("segment"), F.col("steps.category").alias("items"), F.col("steps.place").alias("places"))
    found = frequent_patterns(rows, {0: least}, ordered=True)
    return found.select(
        F.transform("pattern", lambda c: F.element_at(named, c)).alias("categories"), F.col("n").alias("clients"),
        (F.col("n") / F.lit(clients)).alias("share"))
