"""Reports and curation jobs.  Each job is a function ``(spark, base_dir)``
that reads the raw tables under ``base_dir`` and returns a DataFrame."""
