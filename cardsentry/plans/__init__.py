"""Pipelines and reports composed from the operators, and the named jobs
that run them over a folder of tables."""
