"""Structured Streaming jobs that update tables incrementally as rows arrive.

Each `start_*` function takes streaming DataFrames and a `Sink` and returns the running query; the
matching `read_*` function returns the current result. No job sets a watermark, because rows can
arrive weeks late and none may be dropped.
"""
