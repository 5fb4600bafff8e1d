"""Ready-to-run jobs over a data folder.

Each job takes a session and a folder holding the project's tables as
``<name>.parquet`` (``event_log``, ``fact_event``, ``dim_user``,
``dim_event_type``, ``staging_events``) and returns its result as a DataFrame.
Jobs that write (loads, layouts, exports) work in a fresh folder below the
cluster's shared checkpoint folder and return what they wrote, read back.
The input folder is never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickstar.operators import activity, approx, cleaning, cohorts, dimensions, events, funnels, graph
from clickstar.operators import models, quality, retention, revenue, sessions
from clickstar.operators.facts import fact_rows, max_event_key
from clickstar.operators.keys import number_rows
from clickstar.plans import layout, loads, personal_data, refresh
from clickstar.plans.sql import DEFAULT_QUERY, read_sql_file, run_sql, run_statements
from clickstar.plans.warehouse import StarWarehouse
from clickstar.schemas import EVENT_LOG
from clickstar.session import new_work_folder
from clickstar.sources import csv as csv_files
from clickstar.sources.tables import read_table, table_path
from clickstar.streaming import jobs as stream_jobs
from clickstar.streaming import sources as stream_sources


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fact_event")


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_log")


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_events(_raw(spark, data_dir))


def _warehouse(spark: SparkSession, data_dir: str, job: str) -> StarWarehouse:
    return StarWarehouse(spark, new_work_folder(spark, job), seed=data_dir)


# Loading -------------------------------------------------------------------


def load_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all of ``event_log`` as one delivery into a copy of the star; the appended facts."""
    warehouse = _warehouse(spark, data_dir, "load-star")
    return loads.load_delivery(warehouse, _raw(spark, data_dir), "event_log")


def load_csv_delivery(spark: SparkSession, data_dir: str, delivery: str) -> DataFrame:
    """Load the CSV files in folder ``delivery`` into a copy of the star; the appended facts."""
    return loads.load_csv_delivery(_warehouse(spark, data_dir, "load-csv"), delivery)


def load_all_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every delivery of ``event_log`` in batch order; the final user dimension."""
    warehouse = _warehouse(spark, data_dir, "load-all-batches")
    return loads.load_batches(warehouse, _raw(spark, data_dir))


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finish the load left in ``staging_events``; the fact rows it appends."""
    warehouse = _warehouse(spark, data_dir, "resume")
    warehouse.seed_staging()
    return loads.resume_interrupted_load(warehouse)


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed staging rows of ``event_log``; invalid rows dropped."""
    return _cleaned(spark, data_dir)


def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """``staging_events`` after appending the cleaned rows of ``event_log``."""
    warehouse = _warehouse(spark, data_dir, "stage")
    warehouse.seed_staging()
    return loads.stage_events(warehouse, _raw(spark, data_dir))


def upsert_dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """``dim_user`` after upserting the users of the cleaned ``event_log``, as a written snapshot."""
    result = dimensions.upsert_dim_user(read_table(spark, data_dir, "dim_user"), _cleaned(spark, data_dir))
    path = f"{new_work_folder(spark, 'dim-user')}/dim_user"
    result.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def upsert_dim_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """``dim_event_type`` with the unseen types of the cleaned ``event_log`` added, as a written snapshot."""
    result = dimensions.upsert_dim_event_type(
        read_table(spark, data_dir, "dim_event_type"), _cleaned(spark, data_dir)
    )
    path = f"{new_work_folder(spark, 'dim-event-type')}/dim_event_type"
    result.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def assign_event_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows of ``event_log`` with gapless new keys above the facts' greatest key."""
    start = max_event_key(_fact(spark, data_dir))
    return number_rows(_cleaned(spark, data_dir), start, column="event_key")


def append_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows for the cleaned ``event_log`` against the given type dimension, written by date."""
    start = max_event_key(_fact(spark, data_dir))
    rows = fact_rows(
        _cleaned(spark, data_dir), read_table(spark, data_dir, "dim_event_type"), start
    )
    path = f"{new_work_folder(spark, 'append-facts')}/fact_event"
    rows.write.mode("errorifexists").partitionBy("date").parquet(path)
    return layout.read_partitioned_fact(spark, path)


def quarantine_rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows cleaning drops, with the reason, written to a quarantine table."""
    rejected = cleaning.quarantine(_raw(spark, data_dir))
    path = f"{new_work_folder(spark, 'quarantine')}/quarantine"
    rejected.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery and reason, how many raw rows of ``event_log`` cleaning rejects."""
    return cleaning.rejection_summary(_raw(spark, data_dir))


def incremental_metric_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored daily active users after a delivery, with only touched dates restated."""
    path = f"{new_work_folder(spark, 'dau-refresh')}/daily_active_users"
    fact = _fact(spark, data_dir)
    refresh.store_daily_active_users(fact, path)
    refresh.refresh_daily_active_users(fact, _cleaned(spark, data_dir), path)
    return refresh.read_daily_active_users(spark, path)


def user_country_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known users whose stored country the delivery in ``event_log`` changes."""
    return dimensions.user_country_changes(
        read_table(spark, data_dir, "dim_user"), _cleaned(spark, data_dir)
    )


def user_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's countries over all deliveries, with the batches between which each held; a written table."""
    start = dimensions.country_history(read_table(spark, data_dir, "dim_user"))
    delivered = cleaning.clean_events(_raw(spark, data_dir), keep=("batch_id",))
    path = f"{new_work_folder(spark, 'country-history')}/user_country_history"
    dimensions.extend_country_history(start, delivered).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def rebuild_dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user dimension rebuilt from facts alone, as a written snapshot."""
    path = f"{new_work_folder(spark, 'rebuild-dim-user')}/dim_user"
    dimensions.rebuild_dim_user(_fact(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# Quality -------------------------------------------------------------------


def dedupe_fact_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts with one row per client event id: the copy with the smallest key."""
    return quality.dedupe_fact_events(_fact(spark, data_dir))


def check_value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw values of ``event_log`` that would not fit their star column."""
    return cleaning.check_value_domains(_raw(spark, data_dir))


def check_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null or repeated key values in the star tables."""
    return quality.check_key_uniqueness(
        _fact(spark, data_dir),
        read_table(spark, data_dir, "dim_user"),
        read_table(spark, data_dir, "dim_event_type"),
    )


def find_orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose user or event type has no dimension row."""
    return quality.find_orphan_facts(
        _fact(spark, data_dir),
        read_table(spark, data_dir, "dim_user"),
        read_table(spark, data_dir, "dim_event_type"),
    )


def duplicate_events_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client event ids loaded more than once, with copy and version counts."""
    return quality.duplicate_events_report(_fact(spark, data_dir))


def late_arrivals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery: rows dated before or after the delivery date, and how late."""
    cleaned = cleaning.clean_events(_raw(spark, data_dir), keep=("batch_id", "source_file"))
    return quality.late_arrivals_report(cleaned)


def cross_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session ids shared by more than one user."""
    return quality.cross_user_sessions(_fact(spark, data_dir))


# Export and layout ---------------------------------------------------------


def export_events_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """``event_log`` written as a header CSV folder and read back with its declared schema."""
    path = f"{new_work_folder(spark, 'export-csv')}/event_log_csv"
    csv_files.write_csv(_raw(spark, data_dir), path)
    return csv_files.read_csv(spark, path, EVENT_LOG)


def write_fact_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per date partition of the fact table written in lookup-friendly layout."""
    path = f"{new_work_folder(spark, 'fact-layout')}/fact_event"
    layout.write_fact_partitioned(_fact(spark, data_dir), path)
    return layout.partition_row_counts(spark, path)


def _star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    names = ("fact_event", "dim_user", "dim_event_type", "staging_events")
    return {name: read_table(spark, data_dir, name) for name in names}


def run_sql_query(spark: SparkSession, data_dir: str, query: str = DEFAULT_QUERY) -> DataFrame:
    """The caller's ``query`` over views of the star tables; by default daily active users."""
    return run_sql(spark, _star(spark, data_dir), query)


def run_query_file(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """All result rows of the SQL file at ``path`` over views of the star tables; by default the daily reports."""
    return run_statements(spark, _star(spark, data_dir), read_sql_file(spark, path))


# Personal data -------------------------------------------------------------

#: The monitoring account, whose events are no one's activity.
MONITORING_USER = 4242


def erase_users(spark: SparkSession, data_dir: str, user_ids: tuple[int, ...] = (MONITORING_USER,)) -> DataFrame:
    """Rows removed and left per table once the users are erased; the new files go to a fresh folder."""
    tables = {name: [table_path(data_dir, name)] for name in personal_data.USER_TABLES}
    return personal_data.erase_from_tables(spark, tables, user_ids, new_work_folder(spark, "erase-users"))


def export_user_data(spark: SparkSession, data_dir: str, user_ids: tuple[int, ...] = (MONITORING_USER,)) -> DataFrame:
    """Every stored row about the users, from all tables that hold any."""
    tables = {name: read_table(spark, data_dir, name) for name in personal_data.USER_TABLES}
    return personal_data.export_user_data(tables, user_ids)


# Analyses ------------------------------------------------------------------


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per date."""
    return activity.daily_active_users(_fact(spark, data_dir))


def preview_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten dates of daily active users."""
    return activity.preview_daily_active_users(_fact(spark, data_dir))


def top_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most frequent event types of each date."""
    return events.top_event_types(_fact(spark, data_dir))


def day7_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each date's users active again exactly seven days later."""
    return retention.day_n_retention(_fact(spark, data_dir), 7)


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions with a view, an add-to-cart and a purchase, and conversion rates."""
    return funnels.session_funnel(_fact(spark, data_dir))


def dau_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per date and reported country."""
    return activity.dau_by_country(_fact(spark, data_dir))


def weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users in the trailing seven days of each date."""
    return activity.weekly_active_users(_fact(spark, data_dir))


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users in the trailing thirty days of each date."""
    return activity.monthly_active_users(_fact(spark, data_dir))


def dau_mau_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily stickiness: daily over trailing-thirty-day active users."""
    return activity.dau_mau_ratio(_fact(spark, data_dir))


def new_vs_returning_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each date's active users split into first-time and returning."""
    return activity.new_vs_returning_users(_fact(spark, data_dir))


def daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct users per date and event type."""
    return events.daily_event_counts(_fact(spark, data_dir))


def hourly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per clock hour and event type."""
    return events.hourly_event_counts(_fact(spark, data_dir))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One activity profile row per user."""
    return activity.user_activity_summary(_fact(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per session: users, rows, span and purchases."""
    return funnels.session_summary(_fact(spark, data_dir))


def ordered_session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session funnel counting steps only in time order."""
    return funnels.ordered_session_funnel(_fact(spark, data_dir))


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-N retention for every date and N from 1 to 30."""
    return retention.retention_curve(_fact(spark, data_dir))


def new_user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-7 retention of each date's first-time users."""
    return retention.new_user_retention(_fact(spark, data_dir))


def rolling_retention_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each date's users back on any of the next seven days."""
    return retention.rolling_retention(_fact(spark, data_dir), 7)


def retention_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-7 retention by the users' stored country."""
    return retention.retention_by_country(_fact(spark, data_dir), read_table(spark, data_dir, "dim_user"))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily purchases, gross revenue, refunds and net revenue."""
    return revenue.daily_revenue(_fact(spark, data_dir))


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, buyers and net revenue per reported country."""
    return revenue.revenue_by_country(_fact(spark, data_dir))


def average_revenue_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily net revenue per active user."""
    return revenue.average_revenue_per_user(_fact(spark, data_dir))


def purchase_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median, 90th and 99th percentile purchase amounts per date."""
    return revenue.purchase_value_percentiles(_fact(spark, data_dir))


def funnel_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unordered session funnel for each date."""
    return funnels.funnel_by_day(_fact(spark, data_dir))


def funnel_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unordered session funnel for each reported country."""
    return funnels.funnel_by_country(_fact(spark, data_dir))


def sessionize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions rebuilt from pauses of more than 30 minutes in each user's activity."""
    return sessions.sessionize(_fact(spark, data_dir))


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue of each weekly cohort of new users, week by week since they came."""
    return cohorts.cohort_lifetime_value(_fact(spark, data_dir))


def user_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each week's active users by whether they are new, stayed or came back, and how many left."""
    return cohorts.user_growth_accounting(_fact(spark, data_dir))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who put something into the cart and haven't bought since."""
    return funnels.abandoned_carts(_fact(spark, data_dir))


def top_users_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most active users of each date."""
    return activity.top_users_per_day(_fact(spark, data_dir))


def time_to_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from each buyer's first event to their first purchase."""
    return revenue.time_to_first_purchase(_fact(spark, data_dir))


def session_next_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each event type directly follows another within sessions."""
    return events.session_next_event_counts(_fact(spark, data_dir))


def user_session_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of users linked through shared session ids."""
    return graph.user_session_components(_fact(spark, data_dir))


# Approximations ------------------------------------------------------------


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per date from HyperLogLog."""
    return approx.approx_daily_active_users(_fact(spark, data_dir))


def approx_weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated trailing-seven-day users from merged day sketches."""
    return approx.approx_weekly_active_users(_fact(spark, data_dir))


def approx_day7_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-7 retention estimated from per-day user sketches."""
    return approx.approx_day7_retention(_fact(spark, data_dir))


def approx_purchase_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase amount quantiles per date with bounded rank error."""
    return approx.approx_purchase_value_quantiles(_fact(spark, data_dir))


def approx_daily_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct sessions per date."""
    return approx.approx_daily_sessions(_fact(spark, data_dir))


# Streaming -----------------------------------------------------------------


def _event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    # As a pattern, the path may be one file or a folder of files; a stream takes no plain file.
    return stream_sources.read_event_stream(spark, f"{data_dir}/event_log.parque[t]")


def _stream_folders(spark: SparkSession, job: str) -> tuple[str, str]:
    work = new_work_folder(spark, job)
    return f"{work}/checkpoint", f"{work}/output"


def stream_load_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """``event_log`` streamed into a copy of the star; the fact rows appended."""
    work = new_work_folder(spark, "stream-load-star")
    warehouse = StarWarehouse(spark, f"{work}/warehouse", seed=data_dir)
    return stream_jobs.stream_load_star(_event_stream(spark, data_dir), warehouse, f"{work}/checkpoint")


def stream_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily active users kept current over the streamed ``event_log``."""
    checkpoint, output = _stream_folders(spark, "stream-dau")
    return stream_jobs.stream_daily_active_users(_event_stream(spark, data_dir), checkpoint, output)


def stream_top_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three event types per date over the streamed ``event_log``."""
    checkpoint, output = _stream_folders(spark, "stream-top-types")
    return stream_jobs.stream_top_event_types(_event_stream(spark, data_dir), checkpoint, output)


def stream_session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session funnel over the streamed ``event_log``."""
    checkpoint, output = _stream_folders(spark, "stream-funnel")
    return stream_jobs.stream_session_funnel(_event_stream(spark, data_dir), checkpoint, output)


def stream_event_counts_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per one-minute event-time window and type, streamed."""
    checkpoint, output = _stream_folders(spark, "stream-per-minute")
    return stream_jobs.stream_event_counts_per_minute(_event_stream(spark, data_dir), checkpoint, output)


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client event id passed on once from the streamed ``event_log``."""
    checkpoint, output = _stream_folders(spark, "stream-dedupe")
    return stream_jobs.stream_dedupe_events(_event_stream(spark, data_dir), checkpoint, output)


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly purchases and net revenue over the streamed ``event_log``."""
    checkpoint, output = _stream_folders(spark, "stream-hourly-revenue")
    return stream_jobs.stream_hourly_revenue(_event_stream(spark, data_dir), checkpoint, output)


# Models --------------------------------------------------------------------


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability per user from their first week, with labels where known."""
    return models.churn_prediction(_fact(spark, data_dir), read_table(spark, data_dir, "dim_user"))


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase probability per session from its first events, with labels where known."""
    return models.purchase_propensity(_fact(spark, data_dir))
