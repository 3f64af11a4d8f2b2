"""Readers and writers for exports, archives and broker messages."""
