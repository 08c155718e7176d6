"""Typed scans of the marketplace tables and the sinks that write results."""

from hoardline.sources.tables import SCHEMAS, load, load_all
from hoardline.sources.sinks import write_json_records, write_table, write_tables

__all__ = ["SCHEMAS", "load", "load_all", "write_json_records", "write_table", "write_tables"]
