"""The caret-separated catalog file: parsing, quarantine and last-line-wins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.functions.text import parse_int32, trim_control
from reelcast.sources.tables import MOVIE_LINES, input_path

# The ten catalog fields in file order.
CATALOG_FIELDS = ["mid", "name", "descri", "timelong", "issue", "shoot", "language",
                  "genres", "actors", "directors"]
_TEXT_FIELDS = CATALOG_FIELDS[1:]


def read_catalog_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Catalog lines with their position in the input (file name, row in file).

    ``fmt='parquet'`` reads a one-column table of raw lines; ``fmt='text'`` reads
    the headerless text file itself.
    """
    if fmt == "text":
        df = spark.read.text(path)
        return df.select(
            "value", F.col("_metadata.file_name").alias("line_file"),
            F.monotonically_increasing_id().alias("line_index"))
    df = spark.read.schema(MOVIE_LINES).parquet(path)
    return df.select(
        "value", F.col("_metadata.file_name").alias("line_file"),
        F.col("_metadata.row_index").alias("line_index"))


def read_catalog_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_catalog_lines(spark, input_path(data_dir, "movie_lines"))


def parse_catalog_lines(lines: DataFrame) -> DataFrame:
    """Split each line on '^' and trim fields; flag lines that can become catalog rows.

    A line is valid with at least 10 fields and a first field that is a decimal
    integer fitting in 32 bits. Later fields are ignored; empty fields are valid.
    """
    # The ten fields are indexed and trimmed one by one (a higher-order
    # ``transform`` would run interpreted, outside code generation).
    parts = F.split(F.col("value"), r"\^", -1)
    parsed = lines.withColumn("fields", F.array(*[trim_control(F.get(parts, i)) for i in range(10)]))
    mid = parse_int32(F.get(F.col("fields"), 0))
    return (parsed
            .withColumn("mid", F.when(F.size(parts) >= 10, mid))
            .withColumn("valid", F.col("mid").isNotNull()))


def valid_catalog_lines(parsed: DataFrame) -> DataFrame:
    """Valid lines as typed rows, keeping their position for last-wins resolution."""
    cols = [F.get(F.col("fields"), i).alias(name) for i, name in enumerate(_TEXT_FIELDS, start=1)]
    return parsed.filter("valid").select("mid", *cols, "line_file", "line_index")


def quarantined_catalog_lines(parsed: DataFrame) -> DataFrame:
    """Raw text of every line that cannot become a catalog row, repeats kept."""
    return parsed.filter(~F.col("valid")).select("value")


def latest_catalog(valid_lines: DataFrame) -> DataFrame:
    """One row per mid: the valid line that comes last in the input wins.

    Only ``(mid, position)`` is shuffled to find each mid's last line; the
    lines themselves (with descriptions of thousands of words) are then kept
    by a semi-join against those winners. While the winner table (one small
    row per movie) is under the broadcast threshold, adaptive execution
    broadcasts it and full lines never cross a shuffle; beyond it the lines
    are shuffled once, as a grouped ``max_by`` would. On tiny catalogs the
    extra stage costs a fraction of a second.
    """
    last = valid_lines.groupBy("mid").agg(F.max(F.struct("line_file", "line_index")).alias("pos"))
    winners = last.select("mid", F.col("pos.line_file").alias("line_file"),
                          F.col("pos.line_index").alias("line_index"))
    return (valid_lines.join(winners, ["mid", "line_file", "line_index"], "left_semi")
            .select("mid", *_TEXT_FIELDS))


def catalog_duplicate_ids(valid_lines: DataFrame) -> DataFrame:
    """Mids on two or more valid lines: line count, distinct versions, kept name."""
    position = F.struct("line_file", "line_index")
    per_version = (valid_lines.groupBy("mid", *_TEXT_FIELDS)
                   .agg(F.count(F.lit(1)).alias("n"), F.max(position).alias("last_pos")))
    return (per_version.groupBy("mid")
            .agg(F.sum("n").alias("n_lines"), F.count(F.lit(1)).alias("n_versions"),
                 F.max_by("name", "last_pos").alias("kept_name"))
            .filter(F.col("n_lines") >= 2)
            .select("mid", F.col("n_lines").cast("bigint"), "n_versions", "kept_name"))


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog: one typed row per mid from the valid lines of ``movie_lines``."""
    return latest_catalog(valid_catalog_lines(parse_catalog_lines(read_catalog_input(spark, data_dir))))
