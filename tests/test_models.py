"""Model jobs: held-out accuracy on rows with a known signal, and a baseline on real tables."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from clickstar.operators.models import churn_prediction, held_out_accuracy, held_out_ranking, purchase_propensity
from clickstar.schemas import DIM_USER, FACT_EVENT
from clickstar.sources.tables import read_table

START = dt.datetime(2024, 1, 1)


def fact_rows(rows):
    # Made-up facts: (key, user, type, session, timestamp).
    return [
        (k, k, u, t, None, s, ts, ts.date(), "IN", decimal.Decimal("0.00")) for k, (u, t, s, ts) in enumerate(rows, start=1)
    ]


def test_churn_model_separates_engaged_users(spark):
    rows = []
    for user in range(1, 301):
        day0 = START + dt.timedelta(days=user % 5)
        if user % 2:
            rows.append((user, "view", f"s{user}-0", day0))
        else:
            for d in range(0, 40, 2):
                for i in range(3):
                    rows.append((user, "click", f"s{user}-{d}", day0 + dt.timedelta(days=d, minutes=i)))
    fact = spark.createDataFrame(fact_rows(rows), FACT_EVENT)
    users = spark.createDataFrame([(u, "IN") for u in range(1, 301)], DIM_USER)
    scored = churn_prediction(fact, users)
    assert scored.count() == 300
    assert held_out_accuracy(scored, "churned", "churn_probability") >= 0.95


def test_propensity_model_learns_early_carts(spark):
    rows = []
    for session in range(1, 401):
        t = START + dt.timedelta(hours=session)
        if session % 2:
            steps = ["view", "add_to_cart", "add_to_cart", "purchase"]
        else:
            steps = ["view", "view", "click", "view"]
        rows += [(session % 37, kind, f"s{session}", t + dt.timedelta(minutes=i)) for i, kind in enumerate(steps)]
    fact = spark.createDataFrame(fact_rows(rows), FACT_EVENT)
    scored = purchase_propensity(fact)
    assert scored.count() == 400
    assert held_out_accuracy(scored, "purchased", "purchase_probability") >= 0.95


def test_models_beat_or_match_the_majority_class_on_real_tables(spark, sf001):
    fact = read_table(spark, sf001, "fact_event")
    scored = churn_prediction(fact, read_table(spark, sf001, "dim_user"))
    labelled = scored.where(F.col("held_out") & F.col("churned").isNotNull())
    majority = labelled.agg(F.avg(F.col("churned").cast("double"))).first()[0]
    assert held_out_accuracy(scored, "churned", "churn_probability") >= max(majority, 1 - majority) - 0.02


def test_churn_model_ranks_better_than_chance_on_real_tables(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = churn_prediction(read_table(spark, folder, "fact_event"), read_table(spark, folder, "dim_user"))
    assert held_out_ranking(scored, "churned", "churn_probability") > 0.6


def test_every_session_is_scored_and_later_events_do_not_change_its_features(spark):
    kinds = {
        "bought": ["purchase", "view", "view", "view"],
        "short": ["view"],
        "huge": ["view", "click", "view"] + ["click"] * 3000 + ["purchase"],
    }
    kinds |= {f"s{i}": ["view", "click", "view"] + ["purchase"] * (i % 2) for i in range(40)}
    rows = [(1, kind, s, START + dt.timedelta(seconds=i)) for s, steps in kinds.items() for i, kind in enumerate(steps)]
    rows.append((2, "view", "last", START + dt.timedelta(days=1)))
    scored = {r.session_id: r for r in purchase_propensity(spark.createDataFrame(fact_rows(rows), FACT_EVENT)).collect()}
    assert set(scored) == {*kinds, "last"}
    assert scored["bought"].already_purchased and scored["bought"].purchase_probability == 1
    assert scored["bought"].purchased is None and scored["short"].purchased is None
    assert scored["huge"].purchased and scored["s1"].purchased and scored["s0"].purchased is False
    assert scored["huge"].purchase_probability == scored["s0"].purchase_probability == scored["s1"].purchase_probability
    assert scored["last"].is_open
