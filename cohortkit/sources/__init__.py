"""Readers and writers for input tables, CSV files and deliveries, submissions and upserted tables."""
