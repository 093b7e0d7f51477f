"""Readers and writers for bag files, record shards, CSV and YAML files, and stored tables."""
