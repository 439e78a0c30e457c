"""Lazy DataFrame operators: cleaning, features, reports, statistics, models."""
