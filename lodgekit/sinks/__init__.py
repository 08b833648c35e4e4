"""Publishing: full-refresh snapshots and delimited-text exports."""
