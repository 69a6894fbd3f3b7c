"""Batch jobs. Each reads tables from a `Database`, applies operators and models, and writes output tables."""
