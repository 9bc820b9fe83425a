"""Named jobs.  Each public job is a function of ``(spark, data_dir)`` that
reads the raw tables under ``data_dir`` and returns its result DataFrame."""
