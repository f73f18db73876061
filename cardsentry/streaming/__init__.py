"""Structured Streaming versions of the jobs: per-card counts kept in
checkpointed state across micro-batches and restarts."""
