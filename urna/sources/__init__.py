"""Scans and sinks: declared-schema table reads, CSV and GeoJSON I/O, stored rollups."""

from urna.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
