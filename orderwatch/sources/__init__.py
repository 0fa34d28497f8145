"""Readers and writers: tables, raw workbook cells, the legacy sheet and the history store."""
