"""Composed daily plans and end-to-end jobs (daily loads, backfills,
indicator snapshots)."""
