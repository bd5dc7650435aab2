"""The partitioned warehouse table and its loading, correction, maintenance and data protection jobs."""
