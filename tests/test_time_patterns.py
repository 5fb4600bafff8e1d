"""Times with anything after them are rejected."""

from pyspark.sql import functions as F

from clickstar.functions.parsing import TIMESTAMP_PATTERN


def test_a_line_break_after_a_time_is_no_time(spark):
    times = ["2024-01-01T10:00:00Z", "2024-01-01T10:00:00+05:30", "2024-01-01"]
    rows = spark.createDataFrame([(t,) for t in [*times, *(t + "\n" for t in times)]], "t string")
    assert {r.t for r in rows.where(F.col("t").rlike(TIMESTAMP_PATTERN)).collect()} == set(times)
