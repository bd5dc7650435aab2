"""Warehouse data quality checks: constraints, consistency, source reconciliation and audit sampling."""
