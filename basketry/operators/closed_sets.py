"""Closed itemsets: frequent itemsets that no equally frequent larger set contains.

A closed set is what all transactions that hold it have in common. The search
starts from what all transactions share and adds one item at a time, in the
order of the items' numbers; what the matching transactions have in common is
the next closed set. A set is kept only where the added item is the first that
tells it from the set before, so each one is found once. All sets of a level are
extended in one Spark aggregation. Frequent sets that aren't closed are never
made, so a threshold of a single transaction ends as well.

Transactions are bit maps over the numbered frequent items: their common items
are a ``bit_and``, which Spark combines before it shuffles. A very common item
therefore costs no task more than any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.lineage import materialize, spread

WORD = 63
RESULT = ["segment", "items", "freq"]


def _bit(code: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), (code % WORD).cast("int"))


def _word(code: Column) -> Column:
    return F.floor(code / WORD).cast("int")


def _same_below(a: Column, b: Column, code: Column, words: int) -> Column:
    """Whether two bit maps hold the same items with numbers below ``code``."""
    def same(w: int) -> Column:
        differ = a[w].bitwiseXOR(b[w])
        return F.when(_word(code) > w, differ == 0).when(
            _word(code) == w, differ.bitwiseAND(_bit(code) - 1) == 0).otherwise(True)
    return reduce(Column.__and__, [same(w) for w in range(words)])


def _common(words: int) -> Column:
    return F.array(*[F.bit_and(F.col("bits")[w]) for w in range(words)])


def _numbered(transactions: DataFrame, support: float) -> tuple[DataFrame, DataFrame]:
    """(segment, least) thresholds and (segment, item, code) of frequent items, most frequent first."""
    least = materialize(transactions.groupBy("segment").agg(
        F.ceil(F.lit(float(support)) * F.count(F.lit(1))).alias("least")))
    counts = transactions.select("segment", F.explode(F.array_distinct("items")).alias("item")).groupBy(
        "segment", "item").count().join(least, "segment").where("count >= least")
    order = Window.partitionBy("segment").orderBy(F.desc("count"), "item")
    return least, materialize(counts.select("segment", "item", (F.row_number().over(order) - 1).alias("code")))


def closed_itemsets(transactions: DataFrame, support: float = 0.01) -> DataFrame:
    """(segment, items, freq): closed itemsets in at least ``ceil(support * N)`` of a segment's N transactions.

    ``transactions`` has ``basket_id``, ``segment`` (not NULL) and ``items``; empty ones count in N.
    Items are sorted. The table is read several times, so pass a saved one.
    """
    least, names = _numbered(transactions, support)
    top = names.agg(F.max("code")).first()[0]
    if top is None:
        return transactions.sparkSession.createDataFrame([], "segment int, items array<string>, freq long")
    words = top // WORD + 1
    coded = (transactions.select("basket_id", "segment", F.explode("items").alias("item")).join(names, ["segment", "item"])
             .groupBy("basket_id", "segment").agg(
                 F.array_sort(F.collect_set("code")).alias("codes"),
                 F.array(*[F.coalesce(F.bit_or(F.when(_word(F.col("code")) == w, _bit(F.col("code")))), F.lit(0).cast("long"))
                           for w in range(words)]).alias("bits")))
    none = F.array(*[F.lit(0).cast("long")] * words)
    baskets = materialize(spread(transactions.select("basket_id", "segment").join(coded, ["basket_id", "segment"], "left").groupBy(
        "segment", F.coalesce("codes", F.array().cast("array<int>")).alias("codes"),
        F.coalesce("bits", none).alias("bits")).agg(F.count(F.lit(1)).alias("n"))))

    shared = materialize(baskets.groupBy("segment").agg(_common(words).alias("closed"), F.sum("n").alias("freq")))
    found = [shared]
    rows = baskets.join(shared.drop("freq"), "segment").withColumn("added", F.lit(-1))
    while True:
        later = F.filter("codes", lambda c: (c > F.col("added")) & (
            F.element_at("closed", _word(c) + 1).bitwiseAND(_bit(c)) == 0))
        grown = rows.select("segment", "closed", "codes", "bits", "n", F.explode(later).alias("next"))
        sets = (grown.groupBy("segment", "closed", "next").agg(F.sum("n").alias("freq"), _common(words).alias("common"))
                .join(least, "segment").where("freq >= least")
                .where(_same_below(F.col("closed"), F.col("common"), F.col("next"), words)))
        sets = materialize(sets.select("segment", "closed", "next", "common", "freq"))
        if sets.isEmpty():
            break
        found.append(sets.select("segment", F.col("common").alias("closed"), "freq"))
        rows = materialize(grown.where(F.array_max("codes") > F.col("next")).join(
            sets.drop("freq"), ["segment", "closed", "next"]).select(
            "segment", F.col("common").alias("closed"), F.col("next").alias("added"), "codes", "bits", "n"))

    held = F.filter(F.sequence(F.lit(0), F.lit(top)), lambda c: F.element_at("closed", _word(c) + 1).bitwiseAND(_bit(c)) != 0)
    return (reduce(DataFrame.unionByName, found).withColumn("code", F.explode(held)).join(names, ["segment", "code"])
            .groupBy("segment", "closed", "freq").agg(F.array_sort(F.collect_list("item")).alias("items")).select(*RESULT))
