"""Reports kept current over an append-only rule feed."""
