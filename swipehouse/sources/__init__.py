"""Transaction sources and sinks: relational databases, CSV files, snapshots and a synthetic data generator."""
