"""Standalone jobs for each merge step, used to inspect intermediate results."""
