"""Readers and writers for text files, TFRecord shards, stored tables and quarantined records."""
