"""Reading the hospital extract and writing results."""

from ward_analytics.sources.tables import HospitalTables, conform, load_table
from ward_analytics.sources.storage import export_report, store_extract, work_dir

__all__ = ["HospitalTables", "conform", "export_report", "load_table", "store_extract", "work_dir"]
