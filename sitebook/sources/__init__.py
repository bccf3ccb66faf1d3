"""Readers for source tables, workbooks and databases, and the atomic table store."""
