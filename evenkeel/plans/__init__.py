"""Query planning helpers: size estimation and lineage truncation."""
