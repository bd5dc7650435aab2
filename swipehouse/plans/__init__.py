"""The end-to-end monthly workflow: load the warehouse, then publish the usage reports."""
