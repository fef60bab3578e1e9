"""Reusable operators to build, transform, validate and analyse tables with any schema."""
