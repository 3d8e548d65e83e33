"""Consortium-wide paper attribution and the reports built on it."""
