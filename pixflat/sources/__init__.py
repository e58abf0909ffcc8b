"""Readers for the raw events, the registry, snapshots and the catalog."""
