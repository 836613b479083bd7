"""Readers and writers: feeds, lakes, result tables and scratch space on shared storage."""
