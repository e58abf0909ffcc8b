"""Composed jobs: the wide-table build and publish, reports, checks and backfills."""
