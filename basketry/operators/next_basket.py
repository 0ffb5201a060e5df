"""Which products a shopper will buy again in the next order.

Every product that a shopper bought before is a candidate for the shopper's
latest order. A logistic regression tells from past orders how likely it is to
be in there: how often and how lately the shopper bought it, how many orders
there were, and how regularly everyone buys it again.

Shoppers are dealt into folds, and each fold is predicted by a model that was
fitted on the other ones. So no prediction knows its own shopper's basket.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window, functions as F

from basketry.functions.lineage import materialize
from basketry.operators.segmentation import fold_of
from basketry.sources.raw import distinct_orders

FEATURES = ["own_rate", "days_since", "past_orders", "general_rate"]


def _log_odds(part: Column, whole: Column) -> Column:
    return F.log((part + 0.5) / (whole - part + 0.5))


def candidates(orders: DataFrame, prior: DataFrame, train: DataFrame) -> DataFrame:
    """One row per latest order and product bought before, with ``bought`` and the ``FEATURES``.

    ``bought`` is NULL for orders whose lines aren't known.
    """
    orders = orders.where("user_id IS NOT NULL").select(
        "order_id", F.col("user_id").alias("client"), F.to_date("placed_at").alias("day"), "eval_set",
        (F.col("eval_set") == "train").alias("known"))
    past = distinct_orders(orders.where("eval_set = 'prior'"), ("order_id", "client", "day"))
    # There are far fewer orders than lines, so each line gets its client's number of past orders through its order.
    past = past.join(past.groupBy("client").agg(F.count("*").alias("past_orders")), "client")
    baskets = train.groupBy("order_id").agg(F.collect_set("product_id").alias("basket"))
    targets = distinct_orders(orders.where("eval_set IN ('train', 'test')"), ("order_id", "client", "day", "known")).join(
        baskets, "order_id", "left").withColumnRenamed("day", "ordered_on").withColumn(
        "first", F.col("order_id").eqNullSafe(F.min("order_id").over(Window.partitionBy("client"))))
    # Lines are dealt out twice, by order and by client; all that needs them together happens there.
    bought_before = prior.where("product_id IS NOT NULL").select("order_id", "product_id").repartition("order_id").distinct()
    found = F.coalesce(F.array_contains("basket", F.col("product_id")), F.lit(False))
    habits = materialize(
        bought_before.join(past.hint("shuffle_hash"), "order_id").drop("order_id").repartition("client")
        .groupBy("client", "product_id").agg(
            F.count("*").alias("times"), F.max("day").alias("last_on"), F.max("past_orders").alias("past_orders"))
        .join(targets.hint("shuffle_hash"), "client", "left").select(
            "client", "order_id", "product_id", "times", "past_orders", "known", "first",
            F.when(F.col("known"), found).alias("bought"),
            F.greatest(F.lit(0), F.date_diff("ordered_on", "last_on")).alias("days")))
    # A client with several latest orders has a row for each, and counts once.
    general = materialize(habits.where("coalesce(first, true)").groupBy("product_id").agg(
        _log_odds(F.sum("times"), F.sum("past_orders")).alias("general_rate")))
    return habits.where("known IS NOT NULL").join(general, "product_id").select(
        "client", "order_id", "product_id", "bought", _log_odds(F.col("times"), F.col("past_orders")).alias("own_rate"),
        F.log1p("days").alias("days_since"), F.log1p("past_orders").alias("past_orders"), "general_rate")


def predict(rows: DataFrame, folds: int = 3) -> DataFrame:
    """``rows`` of :func:`candidates` as (client, order_id, product_id, bought, probability).

    Without known baskets of other shoppers the probability is a half. Digits that depend
    on the order in which Spark adds up the rows are rounded off.
    """
    # Plain columns repeat few values and take far less room than vectors, which are put together on reading.
    saved = materialize(rows.select("client", "order_id", "product_id", "bought", *FEATURES))
    data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(saved).select(
        "client", "order_id", "product_id", "bought", F.col("bought").cast("double").alias("label"), "features",
        fold_of(F.col("client"), folds).alias("fold"))
    known = {r["fold"]: r["count"] for r in data.filter("label IS NOT NULL").groupBy("fold").count().collect()}
    out = None
    for fold in range(folds):
        own = data.filter(F.col("fold") == fold)
        if sum(n for f, n in known.items() if f != fold):
            model = LogisticRegression(regParam=1e-4, tol=1e-10, probabilityCol="chances").fit(
                data.filter((F.col("fold") != fold) & F.col("label").isNotNull()))
            own = model.transform(own).withColumn("probability", F.round(vector_to_array("chances")[1], 7))
        else:
            own = own.withColumn("probability", F.lit(0.5))
        own = own.select("client", "order_id", "product_id", "bought", "probability")
        out = own if out is None else out.union(own)
    return out


def log_losses(predictions: DataFrame) -> DataFrame:
    """(rows, share, log_loss, constant_log_loss) over known baskets.

    The last column is the loss of giving every row the overall share of bought rows.
    """
    chance = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), F.col("probability")))
    loss = -F.log(F.when(F.col("bought"), chance).otherwise(1 - chance))
    share = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), F.col("share")))
    return predictions.filter("bought IS NOT NULL").agg(
        F.count("*").alias("rows"), F.avg(F.col("bought").cast("int")).alias("share"), F.avg(loss).alias("log_loss")).withColumn(
        "constant_log_loss", -F.col("share") * F.log(share) - (1 - F.col("share")) * F.log(1 - share))
