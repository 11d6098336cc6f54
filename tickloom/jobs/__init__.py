"""Warehouse batch jobs. All are safe to rerun."""
