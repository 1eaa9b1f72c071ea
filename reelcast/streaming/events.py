"""Stateless and deduplicating stream jobs: forwarding, parsing, appending events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.functions.time import has_calendar_time
from reelcast.sources.logs import extract_payloads, parse_payloads, rating_events
from reelcast.streaming import versions
from reelcast.streaming.source import run


#: Columns of the rating table that takes up live ratings; file ratings have no offset.
LIVE_RATINGS = "uid bigint, mid bigint, score double, timestamp bigint, log_offset bigint"


def publish_payloads(logs: DataFrame, location: str, checkpoint: str, fmt: str = "parquet",
                     options: dict[str, str] | None = None, trigger: str | None = None):
    """Publish each qualifying record's payload keyed by its user field.

    File sinks record committed batches in their own log, so each record is
    written exactly once across restarts. With ``fmt='kafka'`` the rows go
    out as ``key = record_key, value = payload``.
    """
    rows = extract_payloads(logs).select("log_offset", "record_key", "payload")
    if fmt == "kafka":
        rows = rows.select(F.col("record_key").alias("key"), F.col("payload").alias("value"))
        writer = rows.writeStream.format("kafka").options(**(options or {}))
    else:
        writer = rows.writeStream.format(fmt).options(**(options or {})).option("path", location)
    return run(writer, checkpoint, trigger)


def split_events(logs: DataFrame, events_location: str, quarantine_location: str,
                 checkpoint: str, trigger: str | None = None):
    """Typed events to one output, malformed payloads (offset, payload) to another.

    Both outputs are written per micro-batch into that batch's partition, so
    a replayed batch overwrites itself instead of appending twice.
    """
    parsed = parse_payloads(extract_payloads(logs))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        versions.write_version(batch.filter("valid").select("log_offset", "uid", "mid", "score", "timestamp"),
                               events_location, batch_id)
        versions.write_version(batch.filter(~F.col("valid")).select("log_offset", "payload"),
                               quarantine_location, batch_id)
        batch.unpersist()

    return run(parsed.writeStream.foreachBatch(write_batch), checkpoint, trigger)


def append_events_to_ratings(logs: DataFrame, table_location: str, checkpoint: str,
                             trigger: str | None = None):
    """Append each batch's rating events to the rating table, once per record.

    The table holds file ratings under ``batch_id = -1`` (written by
    :func:`seed_rating_table`) and each micro-batch's events under its own
    batch partition, replaced if the batch is replayed.
    """
    parsed = parse_payloads(extract_payloads(logs)).filter("valid").select(
        "uid", "mid", "score", "timestamp", "log_offset")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        versions.write_version(batch, table_location, batch_id)

    return run(parsed.writeStream.foreachBatch(write_batch), checkpoint, trigger)


def seed_rating_table(ratings: DataFrame, table_location: str) -> None:
    """Put the file ratings into the table, unless an earlier run has done so."""
    stored = versions.read_versions(ratings.sparkSession, table_location, schema=LIVE_RATINGS)
    if not stored.filter(F.col(versions.BATCH_COL) == -1).isEmpty():
        return
    rows = ratings.select("uid", "mid", "score", "timestamp", F.lit(None).cast("bigint").alias("log_offset"))
    versions.write_version(rows, table_location, -1)


def quarantine_untimed_events(logs: DataFrame, location: str, checkpoint: str, trigger: str | None = None):
    """Set aside the events whose time no calendar shows, which windows and days leave out."""
    untimed = rating_events(logs).filter(~has_calendar_time(F.col("timestamp")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        versions.write_version(batch, location, batch_id)

    return run(untimed.writeStream.foreachBatch(write_batch), checkpoint, trigger)


def events_with_digest(logs: DataFrame) -> DataFrame:
    """Valid rating events with a digest of the full text of the record they came from."""
    return (parse_payloads(extract_payloads(logs, keep=("value",))).filter("valid")
            .select(F.sha2("value", 256).alias("digest"), "log_offset", "uid", "mid", "score", "timestamp"))


def dedupe_events(logs: DataFrame, location: str, checkpoint: str, trigger: str | None = None):
    """Keep the first delivery of each distinct record text (see
    :func:`reelcast.streaming.state.dedupe_with_state`)."""
    from reelcast.streaming.state import dedupe_with_state
    return dedupe_with_state(events_with_digest(logs), location, checkpoint, trigger)
