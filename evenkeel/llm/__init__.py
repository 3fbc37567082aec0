"""Text corpus preparation for language-model training: cleaning, deduplication and mixing.

Each module implements one DataFrame operator. ``queries`` applies them to a data directory; see
``README.md`` in this package for a guide.

All operators process texts of any length without truncation and return an empty result for empty
input. Reporting operators ignore extra columns, whatever their names; those that filter or rewrite
rows preserve them. Each operator documents its handling of nulls, ties and duplicate rows.
"""
