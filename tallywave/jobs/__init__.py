"""Batch jobs that write tables and maintain the lake. Each is safe to rerun after an interruption."""
