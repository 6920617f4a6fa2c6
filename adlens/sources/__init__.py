"""Readers and writers: the typed log layout, raw text ingest, dictionaries, sinks."""
