"""Batch jobs that apply the operators to the datasets.

Each job takes a SparkSession and the directory containing its input tables, and returns a DataFrame.
Jobs that write output also accept an `output_dir`, which defaults to a new directory under the shared directory.
"""
