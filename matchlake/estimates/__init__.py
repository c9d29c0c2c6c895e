"""Approximate queries with documented error, for when exact results need a much larger shuffle."""
