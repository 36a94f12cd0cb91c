"""Readers that turn folders, workbooks, CSV files and staged JSON into DataFrames."""
