"""Incremental updates to the stored publication list from new exports and manual lookups."""
