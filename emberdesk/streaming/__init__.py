"""Structured Streaming jobs that incrementally update tables as files, lines and moves arrive.

Feed corrections can arrive months later and moves are recorded late, so no job sets a
watermark. Each has two entry points: a function that takes any stream and returns an unstarted
``DataStreamWriter``, and a job that runs it on a source table's new files.
"""
