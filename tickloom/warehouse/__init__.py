"""Declarative Parquet tables registered in the Spark catalog, with safe write operations."""

from tickloom.warehouse.catalog import Warehouse
from tickloom.warehouse.spec import LOAD_NO, Period, TableSpec
from tickloom.warehouse.table import Table

__all__ = ["LOAD_NO", "Period", "Table", "TableSpec", "Warehouse"]
