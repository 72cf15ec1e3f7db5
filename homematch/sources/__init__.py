"""Readers for the package's tables, batch and streaming."""

from homematch.sources.listings import bind_listing_columns, scan_listings, scan_listings_jdbc
from homematch.sources.tables import (
    SchemaMismatch, read_table, read_table_stream, spread_small_scan, table_path,
)

__all__ = ["SchemaMismatch", "bind_listing_columns", "read_table", "read_table_stream",
           "scan_listings", "scan_listings_jdbc", "spread_small_scan", "table_path"]
