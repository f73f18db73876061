"""Screening rules and per-card operators on DataFrames (batch or stream)."""
