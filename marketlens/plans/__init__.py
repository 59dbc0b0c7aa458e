"""Business jobs.  Each module offers DataFrame transforms plus ``(spark, source_dir)`` jobs."""
