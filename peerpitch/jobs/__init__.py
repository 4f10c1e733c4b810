"""Batch jobs that read input tables and write to a warehouse. They are safe to interrupt and rerun at any point."""
