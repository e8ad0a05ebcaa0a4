"""Readers for stored tables, CSV exports, JSON documents, snapshots and topics."""
