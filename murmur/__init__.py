"""murmur: sentiment analytics over short social posts on Spark.

Raw search responses become clean staging rows, staging rows get sentiment
scores in batch or from a stream, and scored rows roll up into a time-window
mart with the reports a dashboard reads. Everything is a DataFrame
transformation; see ``murmur.plans.jobs`` for ready-made jobs.
"""

__version__ = "0.1.0"
