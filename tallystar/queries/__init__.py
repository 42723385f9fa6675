"""Predefined jobs over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs read the raw input tables and compose the rest of the library. Jobs that write tables also
accept an ``output_dir``; by default they use scratch space that is deleted on application exit.
"""
