"""Reusable DataFrame operators, parameterized by column names, thresholds and bounds."""
