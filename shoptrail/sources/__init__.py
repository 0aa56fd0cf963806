"""Readers and writers for session files, event shards, submissions and stored tables."""
