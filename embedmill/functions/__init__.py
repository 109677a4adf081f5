"""Column functions that compose like Spark's built-ins and never trigger a shuffle."""
