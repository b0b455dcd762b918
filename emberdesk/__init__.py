"""Spark jobs for satellite fire detections and office case routing."""

__version__ = "0.1.0"
