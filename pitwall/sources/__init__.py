"""Declared schemas, validated reads and the season lap store."""
