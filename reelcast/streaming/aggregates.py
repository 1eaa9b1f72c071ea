"""Stateful stream aggregates: per-movie stats, event-time windows, genre-day counts.

The aggregation state lives in Spark's state store under the checkpoint.
Each micro-batch emits only the keys it changed (update mode) and writes them
as that batch's version; readers take each key's newest version. No watermark
is set by default, because late events of any age must still reach their
window; ``allowed_lateness`` bounds the state when older windows may close.
Windows and days leave out events whose time no calendar shows (see
:func:`reelcast.streaming.events.quarantine_untimed_events`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.functions.time import has_calendar_time
from reelcast.operators.ranking import top_k_per_key
from reelcast.sources.logs import rating_events
from reelcast.streaming import versions
from reelcast.streaming.source import run


def _event_time(events: DataFrame, allowed_lateness: str | None) -> DataFrame:
    timed = events.filter(has_calendar_time(F.col("timestamp"))).withColumn("event_time", F.timestamp_seconds("timestamp"))
    return timed.withWatermark("event_time", allowed_lateness) if allowed_lateness else timed


def _upsert_writer(location: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        versions.write_version(batch, location, batch_id)
    return write_batch


def movie_rating_stats(logs: DataFrame, location: str, checkpoint: str, trigger: str | None = None):
    """Running event count and score sum per movie."""
    stats = (rating_events(logs).groupBy("mid")
             .agg(F.count(F.lit(1)).alias("n_events"), F.sum("score").alias("score_sum")))
    writer = stats.writeStream.outputMode("update").foreachBatch(_upsert_writer(location))
    return run(writer, checkpoint, trigger)


def read_movie_rating_stats(spark, location: str) -> DataFrame:
    stored = versions.read_versions(spark, location, schema="mid bigint, n_events bigint, score_sum double")
    current = versions.latest(stored, ["mid"])
    return current.select("mid", "n_events", (F.col("score_sum") / F.col("n_events")).alias("avg_score"))


def windowed_movie_counts(logs: DataFrame, location: str, checkpoint: str, length: str = "1 hour",
                          slide: str | None = None, allowed_lateness: str | None = None,
                          trigger: str | None = None):
    """Event count and score sum per (event-time window, movie)."""
    events = _event_time(rating_events(logs), allowed_lateness)
    window = F.window("event_time", length, slide) if slide else F.window("event_time", length)
    counts = (events.groupBy(window.alias("w"), "mid")
              .agg(F.count(F.lit(1)).alias("n_events"), F.sum("score").alias("score_sum"))
              .select(F.col("w.start").alias("window_start"), "mid", "n_events", "score_sum"))
    writer = counts.writeStream.outputMode("update").foreachBatch(_upsert_writer(location))
    return run(writer, checkpoint, trigger)


def read_windowed_counts(spark, location: str) -> DataFrame:
    stored = versions.read_versions(
        spark, location, schema="window_start timestamp, mid bigint, n_events bigint, score_sum double")
    current = versions.latest(stored, ["window_start", "mid"])
    return current.select("window_start", "mid", "n_events",
                          (F.col("score_sum") / F.col("n_events")).alias("avg_score"))


def trending(counts: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` movies per window by events, ties to the lower mid."""
    ranked = top_k_per_key(counts, ["window_start"], [F.desc("n_events"), F.asc("mid")], k)
    return ranked.select("window_start", "rank", "mid", "n_events")


def genre_day_user_counts(logs: DataFrame, matches: DataFrame, location: str, checkpoint: str,
                          trigger: str | None = None):
    """Events per (UTC day, genre label, user), joining the stream to the static
    (genre, mid) table read once. Keeping the user in the key makes the
    distinct-user count exact when the versions are rolled up."""
    events = rating_events(logs).filter(has_calendar_time(F.col("timestamp"))).withColumn(
        "day", F.date_from_unix_date(F.floor(F.col("timestamp") / 86400).cast("int")))
    counts = (events.join(matches, "mid").groupBy("day", "genre", "uid")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("s")))
    writer = counts.writeStream.outputMode("update").foreachBatch(_upsert_writer(location))
    return run(writer, checkpoint, trigger)


def read_genre_daily_counts(spark, location: str) -> DataFrame:
    stored = versions.read_versions(
        spark, location, schema="day date, genre string, uid bigint, n bigint, s double")
    current = versions.latest(stored, ["day", "genre", "uid"])
    return current.groupBy("day", "genre").agg(
        F.sum("n").cast("bigint").alias("n_events"), F.count(F.lit(1)).alias("n_users"),
        (F.sum("s") / F.sum("n")).alias("avg_score"))
