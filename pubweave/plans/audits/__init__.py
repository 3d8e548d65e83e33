"""Audits of input data quality, dropped records and rule accuracy."""
