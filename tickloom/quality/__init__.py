"""Data quality assertions on the five models, and audits for issues that column checks miss."""
