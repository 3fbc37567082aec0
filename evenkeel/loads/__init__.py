"""Jobs that write tables: ingestion, export, file layout and incremental updates.

Each job writes to the given output directory, or to a new one under the shared directory by
default, and returns a DataFrame read back from its output.
"""
