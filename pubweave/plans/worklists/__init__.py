"""Worklists for manual review of merge results."""
