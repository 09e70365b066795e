"""Readers for raw station files, and readers and writers for the stored Parquet tables."""
