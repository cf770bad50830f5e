"""Readers and sinks: warehouse tables, landing folders, CSV, JDBC and the broker."""

from harvestlens.sources.tables import read_table, scan_prices

__all__ = ["read_table", "scan_prices"]
