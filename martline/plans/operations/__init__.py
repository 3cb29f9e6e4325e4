"""Operational monitoring: run history, table health, approximate metrics and stream monitors."""
