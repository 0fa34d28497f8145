"""Slip risk: which tracked promises are likely to move later at the next snapshot.

A row of snapshot S *slipped* when a row of the next snapshot was matched to
it (its trail starts with S and this row's token) and is flagged changed and
not improved. Rows with no matched successor (the item left, or matching
dropped the line) carry no label.

Features come from the row and its trail; a logistic regression (Spark ML,
trained with distributed aggregation) learns from labelled snapshots and
scores the newest one.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["days_to_promise", "promise_after_request", "overdue_f", "changed_f", "improved_f",
            "trail_length", "past_moves", "open_qty_f", "share_confirmed", "in_stock", "key_account"]


def features(rows: DataFrame) -> DataFrame:
    """Numeric features of history rows (one row in, one row out)."""
    distinct_tokens = F.size(F.array_distinct(F.transform("trail", lambda e: e["token"])))
    return rows.withColumns({
        "days_to_promise": F.datediff("confirmed_date", "snapshot_date").cast("double"),
        "promise_after_request": F.datediff("confirmed_date", "requested_date").cast("double"),
        "overdue_f": F.coalesce(F.col("overdue").cast("double"), F.lit(0.0)),
        "changed_f": F.coalesce(F.col("changed").cast("double"), F.lit(0.0)),
        "improved_f": F.coalesce(F.col("improved").cast("double"), F.lit(0.0)),
        "trail_length": F.size("trail").cast("double"),
        "past_moves": F.greatest(distinct_tokens - 1, F.lit(0)).cast("double"),
        "open_qty_f": F.coalesce(F.col("open_qty").cast("double"), F.lit(0.0)),
        "share_confirmed": F.coalesce(F.col("confirmed_qty") / F.nullif(F.col("open_qty"), F.lit(0)),
                                      F.lit(0.0)).cast("double"),
        "in_stock": F.coalesce((F.col("total_stock") > 0).cast("double"), F.lit(0.0)),
        "key_account": F.coalesce(F.col("focus").contains("UBC").cast("double"), F.lit(0.0)),
    }).na.fill(0.0, FEATURES)


def labelled(rows: DataFrame) -> DataFrame:
    """Rows with ``slipped`` (1.0/0.0) taken from their matched successors.

    Successors are found with an equi-join on (item, snapshot date, token)
    against the head of each later row's trail (a missing token matches a
    missing token, as in pairing); the successor side is first reduced to
    one flag per key, so a row never multiplies. Both sides are large: stored rows
    look small because trails compress well, so a merge join is asked for.
    """
    heads = (rows.filter(F.size("trail") > 0)
             .select("item_index", F.col("trail")[0]["snapshot_date"].alias("snapshot_date"),
                     F.col("trail")[0]["token"].alias("token"),
                     (F.col("changed") & ~F.col("improved")).alias("_slip"))
             .groupBy("item_index", "snapshot_date", "token")
             .agg(F.max(F.col("_slip").cast("double")).alias("slipped")))
    heads = heads.withColumnsRenamed({"item_index": "_item", "snapshot_date": "_day", "token": "_token"})
    matched = ((F.col("item_index") == F.col("_item")) & (F.col("snapshot_date") == F.col("_day"))
               & F.col("token").eqNullSafe(F.col("_token")))
    return rows.join(heads.hint("merge"), matched, "inner").drop("_item", "_day", "_token")


def examples(rows: DataFrame) -> DataFrame:
    """Labelled rows as snapshot_date, features and ``slipped``. Features are taken
    before the rows meet their successors, so trails stay where they are."""
    return labelled(features(rows)).select("snapshot_date", *FEATURES, "slipped")


def fit_weights(train: DataFrame, max_iter: int = 50) -> tuple[list[float], float]:
    """Logistic-regression coefficients (on the original feature scale) and intercept."""
    train = train.select(*FEATURES, "slipped").persist(StorageLevel.MEMORY_AND_DISK)  # read several times
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(train)
    model = LogisticRegression(featuresCol="features", labelCol="slipped", maxIter=max_iter,
                               regParam=0.01, standardization=True).fit(assembled)
    train.unpersist()
    return [float(w) for w in model.coefficients.toArray()], float(model.intercept)


def score_column(weights: list[float], intercept: float):
    """The slip probability as a built-in expression of the feature columns,
    so scoring runs in generated code without shipping a model to tasks."""
    margin = F.lit(intercept)
    for name, w in zip(FEATURES, weights):
        margin = margin + F.lit(w) * F.col(name)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def held_out_auc(rows: DataFrame, split_date) -> float:
    """Area under ROC on snapshots from ``split_date`` on, trained on earlier ones."""
    data = examples(rows)
    train = data.filter(F.col("snapshot_date") < split_date)
    test = data.filter(F.col("snapshot_date") >= split_date)
    weights, intercept = fit_weights(train)
    scored = test.withColumn("score", score_column(weights, intercept))
    return BinaryClassificationEvaluator(labelCol="slipped", rawPredictionCol="score").evaluate(scored)


def score_latest(rows: DataFrame, latest) -> DataFrame:
    """Trains on every labelled snapshot before ``latest`` and scores its rows."""
    weights, intercept = fit_weights(examples(rows).filter(F.col("snapshot_date") < latest))
    current = features(rows.filter(F.col("snapshot_date") == latest))
    return current.select("snapshot_date", "item_index", "customer_name", "token",
                          score_column(weights, intercept).alias("slip_probability"))
