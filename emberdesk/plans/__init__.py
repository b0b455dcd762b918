"""Batch jobs and reports.

Each job takes a SparkSession and the source table directory, and returns a DataFrame.
Jobs that write output accept a ``target`` directory; if it is omitted, they write to temporary
storage that lasts for the lifetime of the application.
"""
