"""Readers and writers for the relocation tables."""
