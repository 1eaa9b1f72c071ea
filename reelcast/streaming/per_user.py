"""Batch definitions of per-user stream state, used to check the stream jobs
and by batch jobs that need the same rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.functions.time import has_calendar_time

SESSION_GAP_SECONDS = 1800


def sessions(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions of each user: maximal runs whose consecutive gaps are at most
    ``gap_seconds``. Spark's session window extends a session by an event that
    falls at or before the current session end, which is exactly that rule.
    Events whose time no calendar shows belong to no session."""
    timed = events.filter(has_calendar_time(F.col("timestamp"))).withColumn("event_time", F.timestamp_seconds("timestamp"))
    window = F.session_window("event_time", f"{gap_seconds} seconds")
    return (timed.groupBy("uid", window.alias("s"))
            .agg(F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
                 F.count(F.lit(1)).alias("n_events"), F.count_distinct("mid").alias("n_movies"))
            .select("uid", "session_start", "session_end", "n_events", "n_movies"))
