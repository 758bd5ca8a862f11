"""Named jobs over the movie catalogue tables.

Each job module offers lazy DataFrame functions that take their inputs as
DataFrames, and thin ``(spark, folder)`` entry points that read the tables
from a folder of Parquet files and run them.
"""
