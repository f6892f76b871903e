"""Readers of the landed tables, JSON feed parsers, archive landing and sinks."""
