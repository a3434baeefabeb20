"""Batch jobs: each takes paths or tables, runs the operators, and writes its outputs."""
