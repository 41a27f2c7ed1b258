"""Readers for the input tables and landed OTLP/JSON lines."""
