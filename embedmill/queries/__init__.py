"""Predefined queries over a film data directory. Each is a function of `(spark, data_dir)`."""
