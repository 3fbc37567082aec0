"""Approximate queries using sketches and samples, with documented error bounds."""
