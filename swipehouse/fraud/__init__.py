"""Fraud monitoring: alert coverage, transaction-level fraud signals and card network analysis."""
