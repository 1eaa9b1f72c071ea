"""Readers and writers: raw inputs, stored tables and the search index export."""

from reelcast.sources.catalog import (
    CATALOG_FIELDS, catalog_duplicate_ids, latest_catalog, parse_catalog_lines,
    quarantined_catalog_lines, read_catalog_lines, valid_catalog_lines,
)
from reelcast.sources.logs import (
    MARKER, extract_payloads, parse_payloads, quarantined_events, rating_events,
)
from reelcast.sources.ratings import quarantined_ratings, read_ratings, valid_ratings
from reelcast.sources.tables import read_input, read_table, write_table

__all__ = [
    "CATALOG_FIELDS", "MARKER", "catalog_duplicate_ids", "extract_payloads", "latest_catalog",
    "parse_catalog_lines", "parse_payloads", "quarantined_catalog_lines", "quarantined_events",
    "quarantined_ratings", "rating_events", "read_catalog_lines",
    "read_input", "read_ratings", "read_table", "valid_catalog_lines",
    "valid_ratings", "write_table",
]
