"""Readers for the landed tables and for tidemark's own stored outputs."""
