"""Small raw deliveries built by the tests.

All rows are made up for the tests: two deliveries with a known star schema and
known metrics, including a bad time, a missing user, a null type, a null session
shared by two users, a repeated event and a late event.
"""

from __future__ import annotations

from clickstar.schemas import EVENT_LOG

# event_id, user_id, session_id, event_type, timestamp, country, value
DELIVERY_A = [
    (1, "1", "s1", "view", "2024-01-01T09:00:00.000Z", "IN", "0.0"),
    (2, "1", "s1", "add_to_cart", "2024-01-01T09:05:00.000Z", "IN", "0.0"),
    (3, "1", "s1", "purchase", "2024-01-01T09:10:00.000Z", "IN", "49.99"),
    (4, "2", "s2", "view", "2024-01-01T10:00:00.000Z", "US", "0.0"),
    (5, "2", "s2", "click", "2024-01-01T10:01:00.000Z", "US", "0.0"),
    (6, "3", "s3", "signup", "2024-01-01T11:00:00.000Z", "GB", "0.0"),
    (7, "2", "s4", "view", "2024-01-07T08:00:00.000Z", "US", "0.0"),
    (8, "1", "s5", "purchase", "2024-01-08T08:00:00.000Z", "CA", "10.00"),
    (9, "1", "s5", "view", "2024-01-08T08:30:00.000Z", "CA", "0.0"),
    (10, "4", None, None, "2024-01-08T12:00:00.000Z", "AU", "0.0"),
    (11, "3", None, "purchase", "2024-01-08T23:59:59.600Z", "GB", "5.25"),
    (12, "5", "s6", "view", "not-a-time", "IN", "0.0"),
    (13, None, "s7", "view", "2024-01-01T12:00:00.000Z", "IN", "0.0"),
]

DELIVERY_B = [
    (1, "1", "s1", "view", "2024-01-01T09:00:00.000Z", "IN", "0.0"),
    (14, "2", "s8", "refund", "2024-01-08T09:00:00.000Z", None, "-5.25"),
    (15, "6", "s9", "view", "2024-01-09T10:00:00.000Z", "US", "0.0"),
]


def raw_rows(spark, rows, batch_id, day="2024-01-10"):
    full = [r + (batch_id, f"landing/events/{day}/events-p000.csv") for r in rows]
    return spark.createDataFrame(full, EVENT_LOG)
