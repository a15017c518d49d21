"""Queries and jobs: functions of (spark, data_dir) that read the feed's tables and compose operators."""
