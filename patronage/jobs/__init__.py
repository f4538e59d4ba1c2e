"""Batch jobs that read input paths and write reports or stored tables."""
