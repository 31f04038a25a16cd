"""Descriptive analyses. Each returns the table for one chart or check."""
