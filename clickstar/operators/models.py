"""Predictive models over events: user churn and session purchase propensity.

Features are built with DataFrame aggregations, the models are Spark ML logistic
regressions (trained with distributed gradient aggregation), and rows are split
into training and held-out sets by a hash of their key, so the split is the same
on every run and every cluster. Each job returns one scored row per user or
session, with its label where the outcome is already known.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HELD_OUT_PERCENT = 20


def held_out(key: Column) -> Column:
    """True for the fifth of keys kept out of training, chosen by hash."""
    return F.pmod(F.xxhash64(key), F.lit(100)) < HELD_OUT_PERCENT


def _fit_and_score(rows: DataFrame, features: list[str], label: str, key: str, score: str) -> DataFrame:
    assembler = VectorAssembler(inputCols=features, outputCol="_features", handleInvalid="keep")
    prepared = assembler.transform(rows.fillna(0, subset=features))
    training = prepared.where(F.col(label).isNotNull() & ~F.col("held_out")).select(
        "_features", F.col(label).cast("double").alias("_label")
    )
    model = LogisticRegression(
        featuresCol="_features", labelCol="_label", maxIter=50, regParam=0.01, standardization=True
    ).fit(training)
    scored = model.transform(prepared)
    return scored.select(
        *rows.columns, vector_to_array("probability")[1].alias(score)
    ).orderBy(key)


FIRST_WEEK_DAYS = 7
FOLLOW_UP_DAYS = 21

CHURN_FEATURES = [
    "events",
    "active_days",
    "sessions",
    "views",
    "clicks",
    "carts",
    "purchases",
    "net_value",
]


def churn_prediction(fact: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Whether a user goes inactive after their first week, learned and scored per user.

    Features come from each user's first ``FIRST_WEEK_DAYS`` days of events. A
    user is churned when they have no event in the following ``FOLLOW_UP_DAYS``
    days; the label is null while that window is not yet complete. The model is
    fit on labelled users outside the held-out fifth and scores every user. Events
    are first reduced to one row per user and day, so a very active user stays small.
    """
    events = fact.where(F.col("user_id").isNotNull())
    last_date = events.agg(F.max("date")).first()[0]
    days = events.groupBy("user_id", "date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "view").alias("views"),
        F.count_if(F.col("event_type") == "click").alias("clicks"),
        F.count_if(F.col("event_type") == "add_to_cart").alias("carts"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"),
        F.sum("value").alias("net_value"),
    )
    # Each session counts on its first date, so that days add up to distinct sessions.
    started = (
        events.where(F.col("session_id").isNotNull())
        .groupBy("user_id", "session_id")
        .agg(F.min("date").alias("date"))
        .groupBy("user_id", "date")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    first_date = F.min("date").over(Window.partitionBy("user_id"))
    dated = (
        days.join(started, ["user_id", "date"], "left")
        .withColumn("first_date", first_date)
        .withColumn("active_days", F.lit(1))
        .withColumn("_day", F.datediff("date", "first_date"))
    )
    in_week = F.col("_day") < FIRST_WEEK_DAYS
    followed = ~in_week & (F.col("_day") < FIRST_WEEK_DAYS + FOLLOW_UP_DAYS)
    per_user = dated.groupBy("user_id", "first_date").agg(
        *[F.coalesce(F.sum(F.when(in_week, F.col(c))), F.lit(0)).cast("double").alias(c) for c in CHURN_FEATURES],
        F.max(followed).alias("_active_later"),
    )
    observable = F.date_add("first_date", FIRST_WEEK_DAYS + FOLLOW_UP_DAYS - 1) <= F.lit(last_date)
    rows = (
        per_user.join(dim_user.select("user_id", "country"), "user_id", "left")
        .select(
            "user_id",
            "first_date",
            "country",
            *CHURN_FEATURES,
            F.when(observable, ~F.col("_active_later")).alias("churned"),
            held_out(F.col("user_id")).alias("held_out"),
        )
    )
    return _fit_and_score(rows, CHURN_FEATURES, "churned", "user_id", "churn_probability")


EARLY_EVENTS = 3
OPEN_SESSION_MINUTES = 30

PROPENSITY_FEATURES = ["early_views", "early_clicks", "early_carts", "early_seconds"]


def purchase_propensity(fact: DataFrame) -> DataFrame:
    """Whether a purchase follows the first events of a session, learned and scored per session.

    Features come from the first ``EARLY_EVENTS`` events of each non-null session (by
    time, then key), whatever follows them. ``purchased`` says whether a purchase came
    later. It is null, and not learned from, where that is not a question or not known yet:

    * ``already_purchased``: a purchase is among the first events; the probability is 1.
    * ``is_open``: the last event lies within ``OPEN_SESSION_MINUTES`` of the newest one.
    * The session has fewer events than the features look at.

    Every non-null session has one row. Only its first events of each partition are
    shuffled, so one very long session does not gather in one task.
    """
    sessions = fact.where(F.col("session_id").isNotNull())
    newest = sessions.agg(F.max("event_ts")).first()[0]
    is_purchase = F.col("event_type") == "purchase"
    whole = sessions.groupBy("session_id").agg(
        F.count_if(is_purchase).alias("_purchases"), F.max("event_ts").alias("_last_ts")
    )
    order = Window.partitionBy("session_id").orderBy("event_ts", "event_key")
    early = (
        sessions.select("session_id", "event_ts", "event_key", "event_type")
        .withColumn("_n", F.row_number().over(order))
        .where(F.col("_n") <= EARLY_EVENTS)
    )
    features = early.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("early_events"),
        F.count_if(F.col("event_type") == "view").cast("double").alias("early_views"),
        F.count_if(F.col("event_type") == "click").cast("double").alias("early_clicks"),
        F.count_if(F.col("event_type") == "add_to_cart").cast("double").alias("early_carts"),
        F.timestamp_diff("SECOND", F.min("event_ts"), F.max("event_ts")).cast("double").alias("early_seconds"),
        (F.count_if(is_purchase) > 0).alias("already_purchased"),
    )
    is_open = F.col("_last_ts") >= F.timestamp_add("MINUTE", F.lit(-OPEN_SESSION_MINUTES), F.lit(newest))
    known = ~is_open & ~F.col("already_purchased") & (F.col("early_events") == EARLY_EVENTS)
    rows = features.join(whole, "session_id").select(
        "session_id",
        "early_events",
        *PROPENSITY_FEATURES,
        "already_purchased",
        is_open.alias("is_open"),
        F.when(known, F.col("_purchases") > 0).alias("purchased"),
        held_out(F.col("session_id")).alias("held_out"),
    )
    scored = _fit_and_score(rows, PROPENSITY_FEATURES, "purchased", "session_id", "purchase_probability")
    probability = F.when(F.col("already_purchased"), 1.0).otherwise(F.col("purchase_probability"))
    return scored.withColumn("purchase_probability", probability)


def held_out_accuracy(scored: DataFrame, label: str, score: str) -> float:
    """Share of labelled held-out rows whose rounded score equals the label."""
    stats = scored.where(F.col("held_out") & F.col(label).isNotNull()).agg(
        F.avg(((F.col(score) >= 0.5) == F.col(label)).cast("double"))
    )
    return stats.first()[0]


def held_out_ranking(scored: DataFrame, label: str, score: str) -> float:
    """Area under the ROC curve of the labelled held-out rows; 0.5 is chance."""
    rows = scored.where(F.col("held_out") & F.col(label).isNotNull())
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol="_label")
    return evaluator.evaluate(rows.select(score, F.col(label).cast("double").alias("_label")))
