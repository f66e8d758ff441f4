"""Data sources and sinks: data folders, stored tables and topics."""
