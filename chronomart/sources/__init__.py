"""Readers for the raw sources, static dimensions and table sinks."""

from chronomart.sources.reader import SOURCE_NAMES, read_source, read_sources
from chronomart.sources.schemas import SOURCE_SCHEMAS, BUSINESS_KEYS

__all__ = ["SOURCE_NAMES", "SOURCE_SCHEMAS", "BUSINESS_KEYS", "read_source", "read_sources"]
