"""Ingestion jobs that validate, load and directly merge raw export files."""
