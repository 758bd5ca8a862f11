"""Operators for preparing training text for language models.

Each module holds one operator with a general DataFrame interface and, at its
end, a ``*_job(spark, folder)`` function that applies it to a whole table of a
folder of Parquet tables.  Operators read only the columns they are told to
and return columns of their own, so extra columns never clash.
"""
