"""Multi-job Spark workflows that evaluate user-defined SQL or keep stored tables in sync."""
