"""Landed inputs (HTML pages, JSON documents, workbooks) and Parquet storage."""

from bolsaflow.sources.html_pages import latest_fetches, parse_screen_pages
from bolsaflow.sources.loads import append_history, append_loads, read_history, read_ledger
from bolsaflow.sources.quote_docs import parse_quote_docs
from bolsaflow.sources.storage import (
    LANDED_TABLES,
    publish_table,
    publish_tables,
    read_landed,
    read_snapshot_day,
    write_snapshot,
)

__all__ = [
    "LANDED_TABLES", "append_history", "append_loads", "latest_fetches", "parse_quote_docs",
    "parse_screen_pages", "publish_table", "publish_tables", "read_history", "read_landed",
    "read_ledger", "read_snapshot_day", "write_snapshot",
]
