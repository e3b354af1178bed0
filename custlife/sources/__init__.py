"""Readers for the sales tables, tab-separated sales files and the landing feed."""

from custlife.sources.tables import TRANSACTION_COLUMNS, read_table, transactions

__all__ = ["TRANSACTION_COLUMNS", "read_table", "transactions"]
