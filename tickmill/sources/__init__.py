"""Readers and writers: raw feeds, the Bronze log, the Silver table and input tables."""
