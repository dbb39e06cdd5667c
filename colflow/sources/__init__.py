"""Readers for text and Parquet datasets."""
