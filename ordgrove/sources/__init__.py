"""Readers, ingestion jobs and writers for the modelling tables."""
