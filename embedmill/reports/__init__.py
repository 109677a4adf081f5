"""Data quality checks and metrics to run before and after an embedding job."""
