"""Rating events carried by the web application's log records.

A record qualifies when its text contains the marker. Its payload is the text
after the first marker up to the next one (or the end), trimmed. A payload
``uid|mid|score|timestamp`` becomes a typed event; anything else is
quarantined with its offset. Every function here works on batch and
streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.functions.text import trim_control

# The marker the web application writes in front of a rating payload.
MARKER = "MOVIE_RATING_PREFIX:"

EVENT_COLUMNS = ["log_offset", "uid", "mid", "score", "timestamp"]


def extract_payloads(logs: DataFrame, marker: str = MARKER, keep: tuple[str, ...] = ()) -> DataFrame:
    """Qualifying records as ``log_offset, record_key, payload`` (plus ``logged_at``
    and any ``keep`` columns).

    ``record_key`` is the payload text before its first '|', trimmed, which is
    the user id of a well-formed payload; keying by it spreads records over
    partitions instead of sending all of them to one.
    """
    qualifying = logs.filter(F.col("value").isNotNull() & F.col("value").contains(marker))
    payload = trim_control(F.split_part(F.col("value"), F.lit(marker), F.lit(2)))
    return (qualifying
            .withColumn("payload", payload)
            .withColumn("record_key", trim_control(F.substring_index(F.col("payload"), "|", 1)))
            .select("log_offset", "logged_at", "record_key", "payload", *keep))


# A well-formed payload: four '|'-separated fields, each optionally padded
# with characters up to U+0020 -- integer uid, integer mid, decimal score,
# integer timestamp -- then optionally more fields, which are ignored.
_PAD = r"[\x00-\x20]*"
_INTEGER_FIELD = r"([+-]?[0-9]+)"
_DECIMAL_FIELD = r"([+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+))"
PAYLOAD_PATTERN = ("(?s)^" + _PAD + _INTEGER_FIELD + _PAD + r"\|" + _PAD + _INTEGER_FIELD + _PAD + r"\|"
                   + _PAD + _DECIMAL_FIELD + _PAD + r"\|" + _PAD + _INTEGER_FIELD + _PAD + r"(?:\|.*)?\z")
_DOUBLE_MAX = 1.7976931348623157e308


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Type each payload; ``valid`` is false for malformed ones.

    Valid: at least 4 '|'-separated fields after trimming, uid and mid decimal
    integers within 32 bits, a decimal integer timestamp within 64 bits and a
    finite decimal score. Later fields are ignored; scores are not
    range-checked.

    One anchored regular expression checks the shape and captures the fields;
    ``try_cast`` does the range checks. The fields are generated columns, which
    Catalyst does not copy into the validity filter, so each is matched once.
    """
    fields = F.struct(*(F.regexp_extract(F.col("payload"), PAYLOAD_PATTERN, i).alias(f"_f{i}") for i in range(1, 5)))
    score = F.col("_f3").try_cast("double")
    typed = (payloads.select("*", F.inline(F.array(fields)))
             .withColumn("uid", F.col("_f1").try_cast("int").cast("bigint"))
             .withColumn("mid", F.col("_f2").try_cast("int").cast("bigint"))
             .withColumn("score", F.when(score.between(-_DOUBLE_MAX, _DOUBLE_MAX), score))
             .withColumn("timestamp", F.col("_f4").try_cast("bigint"))
             .drop("_f1", "_f2", "_f3", "_f4"))
    valid = (F.col("uid").isNotNull() & F.col("mid").isNotNull()
             & F.col("score").isNotNull() & F.col("timestamp").isNotNull())
    return typed.withColumn("valid", valid)


def rating_events(logs: DataFrame, keep_logged_at: bool = False) -> DataFrame:
    """Typed rating events, one per qualifying record with a valid payload."""
    parsed = parse_payloads(extract_payloads(logs)).filter("valid")
    cols = EVENT_COLUMNS + (["logged_at"] if keep_logged_at else [])
    return parsed.select(*cols)


def quarantined_events(logs: DataFrame) -> DataFrame:
    """Qualifying records whose payload is malformed: offset and payload."""
    return parse_payloads(extract_payloads(logs)).filter(~F.col("valid")).select("log_offset", "payload")
