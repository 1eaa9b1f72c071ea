"""reelcast: a PySpark-native movie recommendation analytics library.

The package turns a movie catalog file, explicit ratings, free-text tags and the
web application's log topic into ranking tables, collaborative-filtering and
content-based recommendations, and real-time per-user lists, all as Spark
DataFrame and Structured Streaming jobs.

Layout:
  functions/  column expressions (parsing, trimming, time, vectors)
  sources/    readers and writers for the raw inputs and stored tables
  operators/  DataFrame -> DataFrame building blocks
  plans/      end-to-end jobs that read the input tables and return results
  streaming/  Structured Streaming jobs over the log topic
"""

__version__ = "0.1.0"
