"""Declared schemas, table readers, landed-payload parsing and sinks."""
