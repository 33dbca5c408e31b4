"""Readers and writers for input tables, incoming CSV records, stored web pages, dataset splits and upsert tables."""
