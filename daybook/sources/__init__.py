"""Readers for survey tables, survey CSV files and delivered CSV lines."""

from daybook.sources.tables import read_table

__all__ = ["read_table"]
