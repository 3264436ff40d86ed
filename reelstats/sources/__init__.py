"""Readers and writers: text logs, delimited ingest, TSV results, the message topic, tables."""
