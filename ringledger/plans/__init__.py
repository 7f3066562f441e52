"""Batch jobs that write to a warehouse: setup, loads, validation, backfill and refresh."""
