"""Readers for the shop's logs, line ingestion, quarantine, and result sinks."""
