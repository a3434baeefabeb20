"""Structured Streaming jobs.

Each module has a `start_...` function, which takes a stream and a directory and returns the running
query, and a `read_...` function for the current result. The directory holds the checkpoint and the
outputs; restarting with the same directory resumes without data loss or duplicates.

No job sets a watermark. Data can arrive days late and must still be counted, so state is kept on
disk, in RocksDB or in tables, rather than evicted.
"""
