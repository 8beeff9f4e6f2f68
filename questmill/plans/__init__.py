"""Batch entry points that wire operators to the input tables.

Each takes a SparkSession and the input table directory and returns a DataFrame. Jobs that also
write output take an ``out_dir``, which defaults to a new shared scratch directory.
"""
