"""clickstar: product event analytics on Spark.

Raw client events are cleaned, loaded incrementally into a star schema
(``dim_user``, ``dim_event_type``, ``fact_event``) and analysed by day, user and
session. Every operator is a function from DataFrames to a DataFrame built from
Spark SQL expressions, so the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
