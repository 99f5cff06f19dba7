"""Structured Streaming jobs: cleaning arriving postings, hourly counts including late rows,
change-log and mutation-log merges into maintained tables, and incremental loading of arriving
CSV files. Each keeps its progress in a checkpoint folder and survives stops and restarts.
"""
