"""Readers for Parquet tables, landed text files and workbooks, and country metadata feed responses."""
