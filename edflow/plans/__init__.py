"""Composed plans and batch jobs: the stay model, ingest, silver, gold, refresh and rebuild."""
