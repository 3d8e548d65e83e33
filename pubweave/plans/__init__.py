"""Batch jobs, organised into one package per domain.

Each module exposes two interfaces. DataFrame transformations can be composed with your own code.
Functions taking ``(spark, data_dir)`` are complete jobs: they read named tables from a directory,
write any outputs, and return the result.
"""
