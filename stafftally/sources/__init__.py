"""Readers that turn Parquet tables, CSV folders and workbooks into typed DataFrames."""
