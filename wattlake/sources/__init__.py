"""Readers and writers: input tables, the web sources and their payloads, and the partitioned lake."""
