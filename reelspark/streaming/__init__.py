"""Structured Streaming jobs that read folders of incoming Parquet files.

Late data is always accepted, so no watermark could ever evict state. The jobs therefore persist
their state in tables, and each micro-batch reads only the days or keys it affects.
"""
