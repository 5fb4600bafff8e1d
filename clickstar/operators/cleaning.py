"""Cleaning of raw event rows into typed staging rows.

A raw row is kept when its user and time parse and none of its values would
overflow a star column. Rows that fail are never lost silently: ``quarantine``
returns each with the first reason that applies. All three operators are one
narrow pass over the input (no shuffle), so they scale with the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.functions.parsing import parse_amount, parse_event_timestamp, parse_whole_number
from clickstar.schemas import (
    AMOUNT_LIMIT,
    MAX_COUNTRY_CHARS,
    MAX_EVENT_TYPE_CHARS,
    MAX_SESSION_ID_CHARS,
)


def parse_raw(raw: DataFrame) -> DataFrame:
    """``raw`` with its fields parsed once: ``_user``, ``_ts``, ``_amount``, ``_too_long``, ``_reason``.

    Every later expression reads these columns instead of re-parsing the text, so
    each regular expression runs once per row.
    """
    parsed = raw.select(
        "*",
        parse_whole_number(raw["user_id"]).alias("_user"),
        parse_event_timestamp(raw["timestamp"]).alias("_ts"),
        parse_amount(raw["value"]).alias("_amount"),
        F.coalesce(
            (F.length(raw["session_id"]) > MAX_SESSION_ID_CHARS)
            | (F.length(raw["event_type"]) > MAX_EVENT_TYPE_CHARS)
            | (F.length(raw["country"]) > MAX_COUNTRY_CHARS),
            F.lit(False),
        ).alias("_too_long"),
    )
    value_fits = F.col("_amount").isNotNull() & (F.abs(F.col("_amount")) < F.lit(AMOUNT_LIMIT))
    reason = (
        F.when(F.col("user_id").isNull(), F.lit("missing_user"))
        .when(F.col("_user").isNull(), F.lit("bad_user"))
        .when(F.col("_ts").isNull(), F.lit("bad_timestamp"))
        .when(F.col("_too_long"), F.lit("too_long"))
        .when(F.col("value").isNotNull() & ~value_fits, F.lit("bad_value"))
    )
    return parsed.select("*", value_fits.alias("_value_fits"), reason.alias("_reason"))


def clean_events(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse and type raw event rows for staging.

    Rows without a valid user or time, and rows with a value that would not fit
    the star, are dropped; every other row is kept once per occurrence. Text
    columns pass through unchanged. ``keep`` names extra raw columns to carry
    along, such as ``batch_id``. One narrow pass: no shuffle.
    """
    return kept_rows(parse_raw(raw), keep)


def kept_rows(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The typed staging rows of a ``parse_raw`` result.

    Each kept row is emitted by one generator expression (an array of one typed
    row, or null for a dropped row). A filter followed by a projection would
    evaluate the parse twice, since Spark shares no subexpressions between them.
    """
    row = F.struct(
        F.col("event_id").cast("bigint").alias("event_id"),
        F.col("_user").alias("user_id"),
        F.col("session_id"),
        F.col("event_type"),
        F.col("_ts").alias("event_timestamp"),
        F.col("country"),
        F.col("_amount").cast("decimal(10,2)").alias("value"),
        *[F.col(c) for c in keep],
    )
    return parsed.select(F.inline(F.when(F.col("_reason").isNull(), F.array(row))))


def sorted_rows(parsed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every row of a ``parse_raw`` result with its ``outcome``, so that one write can keep both kinds.

    A ``staged`` row has the typed staging columns; a ``rejected`` one has its raw ``columns``
    as ``raw`` and its ``reason``. The other columns are null.
    """
    kept = F.col("_reason").isNull()
    typed = {
        "event_id": F.col("event_id").cast("bigint"),
        "user_id": F.col("_user"),
        "session_id": F.col("session_id"),
        "event_type": F.col("event_type"),
        "event_timestamp": F.col("_ts"),
        "country": F.col("country"),
        "value": F.col("_amount").try_cast("decimal(10,2)"),
    }
    return parsed.select(
        *(F.when(kept, column).alias(name) for name, column in typed.items()),
        F.when(~kept, F.struct(*columns)).alias("raw"),
        F.col("_reason").alias("reason"),
        F.when(kept, "staged").otherwise("rejected").alias("outcome"),
    )


def rejected_rows(parsed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The raw ``columns`` of a ``parse_raw`` result's dropped rows, with their reason.

    Emitted by one generator expression, like ``kept_rows``, so the parse runs once.
    """
    row = F.struct(*[F.col(c) for c in columns], F.col("_reason").alias("reason"))
    return parsed.select(F.inline(F.when(F.col("_reason").isNotNull(), F.array(row))))


def check_value_domains(raw: DataFrame) -> DataFrame:
    """Raw values that would not fit their staging column, one row per (row, column).

    Problems: ``bad_user`` (not a whole 64-bit numeral), ``bad_value`` (not a
    numeral, or too large for ``decimal(10,2)`` after rounding) and ``too_long``
    (text over the column's length). Nulls are never violations and timestamps
    are not checked here.
    """
    parsed = parse_raw(raw)

    def violation(column: str, failed: Column, problem: str) -> Column:
        return F.when(
            F.col(column).isNotNull() & failed,
            F.struct(
                F.lit(column).alias("column_name"),
                F.col(column).alias("bad_value"),
                F.lit(problem).alias("problem"),
            ),
        )

    checks = F.array(
        violation("user_id", F.col("_user").isNull(), "bad_user"),
        violation("session_id", F.length("session_id") > MAX_SESSION_ID_CHARS, "too_long"),
        violation("event_type", F.length("event_type") > MAX_EVENT_TYPE_CHARS, "too_long"),
        violation("country", F.length("country") > MAX_COUNTRY_CHARS, "too_long"),
        violation("value", ~F.col("_value_fits"), "bad_value"),
    )
    found = parsed.select(
        "event_id", "batch_id", F.filter(checks, lambda v: v.isNotNull()).alias("_found")
    ).where(F.size("_found") > 0)
    return found.select("event_id", "batch_id", F.inline("_found"))


def quarantine(raw: DataFrame) -> DataFrame:
    """Every raw row cleaning drops, unchanged, with the first ``reason`` that applies.

    Reasons in order: ``missing_user``, ``bad_user``, ``bad_timestamp``,
    ``too_long``, ``bad_value``. Together with ``clean_events`` it partitions the
    input: the two row counts add up to the raw row count.
    """
    return rejected_rows(parse_raw(raw), raw.columns)


def rejection_summary(raw: DataFrame) -> DataFrame:
    """Per delivery and reason, how many raw rows cleaning rejects, and their share of the delivery."""
    parsed = parse_raw(raw)
    per_batch = parsed.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_rows"))
    rejected = (
        parsed.where(F.col("_reason").isNotNull())
        .groupBy("batch_id", F.col("_reason").alias("reason"))
        .agg(F.count(F.lit(1)).alias("rejected_rows"))
    )
    return (
        rejected.join(per_batch, "batch_id")
        .select(
            "batch_id",
            "reason",
            "rejected_rows",
            F.col("_rows").alias("batch_rows"),
            (F.col("rejected_rows") / F.col("_rows")).cast("double").alias("share"),
        )
        .orderBy("batch_id", "reason")
    )


# Checking SQL (DuckDB dialect) over a view named ``event_log``: the same
# cleaning rules restated independently, as the first part of each statement.

CLEANING_STEPS_SQL = r"""
WITH trimmed AS (
  SELECT *,
         regexp_replace(user_id, '^\s+|\s+$', '', 'g') AS u_txt,
         regexp_replace(value, '^\s+|\s+$', '', 'g') AS v_txt,
         regexp_full_match(timestamp,
           '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?') AS ts_ok,
         regexp_extract(timestamp, '\.(\d{1,6})', 1) AS frac,
         regexp_extract(timestamp, '([+-])(\d{2}):(\d{2})$', 0) AS zone
  FROM event_log),
parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(u_txt, '[+-]?\d+(\.0+)?')
              THEN TRY_CAST(regexp_extract(u_txt, '^([+-]?\d+)', 1) AS BIGINT) END AS uid,
         CASE WHEN regexp_full_match(v_txt, '[+-]?\d+(\.\d+)?')
              THEN TRY_CAST(v_txt AS DECIMAL(38,2)) END AS amt,
         CASE WHEN ts_ok
               AND (length(timestamp) < 19 OR TRY_CAST(substr(timestamp, 18, 2) AS INTEGER) <= 59)
               AND (zone = '' OR (CAST(substr(zone, 2, 2) AS INTEGER) <= 18
                                  AND CAST(substr(zone, 5, 2) AS INTEGER) <= 59))
              THEN try_strptime(substr(timestamp, 1, 10) || ' ' ||
                                CASE WHEN length(timestamp) >= 19 THEN substr(timestamp, 12, 8)
                                     ELSE '00:00:00' END, '%Y-%m-%d %H:%M:%S')
                   + to_seconds(CASE WHEN frac <> '' AND substr(frac, 1, 1) >= '5' THEN 1 ELSE 0 END)
                   - to_minutes(CASE WHEN zone = '' THEN 0
                                     ELSE (CASE WHEN substr(zone, 1, 1) = '-' THEN -1 ELSE 1 END)
                                          * (CAST(substr(zone, 2, 2) AS INTEGER) * 60
                                             + CAST(substr(zone, 5, 2) AS INTEGER)) END)
         END AS ts,
         coalesce(length(session_id) > 255 OR length(event_type) > 100 OR length(country) > 100, false)
           AS too_long
  FROM trimmed),
classified AS (
  SELECT *,
         CASE WHEN user_id IS NULL THEN 'missing_user'
              WHEN uid IS NULL THEN 'bad_user'
              WHEN ts IS NULL THEN 'bad_timestamp'
              WHEN too_long THEN 'too_long'
              WHEN value IS NOT NULL AND (amt IS NULL OR abs(amt) >= 100000000) THEN 'bad_value'
         END AS reason
  FROM parsed)
"""

CLEAN_EVENTS_SQL = (
    CLEANING_STEPS_SQL
    + """
SELECT event_id, uid AS user_id, session_id, event_type, CAST(ts AS TIMESTAMP) AS event_timestamp, country,
       CAST(amt AS DECIMAL(10,2)) AS value
FROM classified WHERE reason IS NULL
"""
)

QUARANTINE_REJECTED_EVENTS_SQL = (
    CLEANING_STEPS_SQL
    + """
SELECT event_id, user_id, session_id, event_type, timestamp, country, value, batch_id, source_file, reason
FROM classified WHERE reason IS NOT NULL
"""
)

CHECK_VALUE_DOMAINS_SQL = (
    CLEANING_STEPS_SQL
    + """
SELECT event_id, batch_id, 'user_id' AS column_name, user_id AS bad_value, 'bad_user' AS problem
FROM classified WHERE user_id IS NOT NULL AND uid IS NULL
UNION ALL
SELECT event_id, batch_id, 'session_id', session_id, 'too_long' FROM classified WHERE length(session_id) > 255
UNION ALL
SELECT event_id, batch_id, 'event_type', event_type, 'too_long' FROM classified WHERE length(event_type) > 100
UNION ALL
SELECT event_id, batch_id, 'country', country, 'too_long' FROM classified WHERE length(country) > 100
UNION ALL
SELECT event_id, batch_id, 'value', value, 'bad_value' FROM classified
WHERE value IS NOT NULL AND (amt IS NULL OR abs(amt) >= 100000000)
"""
)

LATE_ARRIVALS_REPORT_SQL = (
    CLEANING_STEPS_SQL
    + r"""
, dated AS (
  SELECT batch_id, CAST(ts AS DATE) AS event_date,
         CAST(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})/[^/]*$', 1) AS DATE) AS delivery_date
  FROM classified WHERE reason IS NULL)
SELECT batch_id, MAX(delivery_date) AS delivery_date, COUNT(*) AS n_rows,
       CAST(COUNT(*) FILTER (WHERE event_date < delivery_date) AS BIGINT) AS late_rows,
       CAST(COUNT(*) FILTER (WHERE event_date > delivery_date) AS BIGINT) AS early_rows,
       CAST(COALESCE(MAX(delivery_date - event_date) FILTER (WHERE event_date < delivery_date), 0) AS INTEGER)
         AS max_days_late,
       MIN(event_date) AS oldest_event_date
FROM dated GROUP BY batch_id ORDER BY batch_id
"""
)

# The cleaned rows as a CTE named ``cleaned``, for statements that build on them.
CLEANED_ROWS_SQL = (
    CLEANING_STEPS_SQL
    + """
, cleaned AS (
  SELECT event_id, uid AS user_id, session_id, event_type, CAST(ts AS TIMESTAMP) AS event_timestamp, country,
         CAST(amt AS DECIMAL(10,2)) AS value, batch_id
  FROM classified WHERE reason IS NULL)
"""
)

REJECTION_SUMMARY_SQL = (
    CLEANING_STEPS_SQL
    + """
, per_batch AS (SELECT batch_id, COUNT(*) AS batch_rows FROM classified GROUP BY batch_id)
SELECT j.batch_id, j.reason, COUNT(*) AS rejected_rows, p.batch_rows,
       CAST(COUNT(*) AS DOUBLE) / p.batch_rows AS share
FROM classified j JOIN per_batch p ON j.batch_id = p.batch_id
WHERE j.reason IS NOT NULL
GROUP BY j.batch_id, j.reason, p.batch_rows ORDER BY j.batch_id, j.reason
"""
)
