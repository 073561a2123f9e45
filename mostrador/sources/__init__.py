"""Typed reads and writes of the shop's tables and logs."""
