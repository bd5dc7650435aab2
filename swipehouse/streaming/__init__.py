"""Streaming jobs that update tables, summaries and alerts, handling out-of-order and arbitrarily late data."""
