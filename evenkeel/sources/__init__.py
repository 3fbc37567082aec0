"""Table readers, writers and schemas."""
