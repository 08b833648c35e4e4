"""Reports and audits, each a job of (spark, source_dir)."""
