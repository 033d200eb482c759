"""Declared schemas, table readers, payload decoders and sinks."""
