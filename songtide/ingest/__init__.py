"""Ingestion jobs that turn configurations and listings into landed post and track files."""
