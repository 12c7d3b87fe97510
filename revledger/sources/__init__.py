"""Readers and writers at the edges of the reports."""

from revledger.sources.tables import TABLES, CatalogWarehouse, Warehouse, snapshot, write_by_load
from revledger.sources.files import export_csv, read_catalog_csv
from revledger.sources.jdbc import read_jdbc_snapshot, write_jdbc
from revledger.sources.storage import shared_dir

__all__ = [
    "TABLES",
    "CatalogWarehouse",
    "Warehouse",
    "export_csv",
    "read_catalog_csv",
    "read_jdbc_snapshot",
    "shared_dir",
    "snapshot",
    "write_by_load",
    "write_jdbc",
]
