"""Readers for the landed source tables, with explicit schemas."""
