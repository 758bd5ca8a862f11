"""Expressions that flatten structs and arrays of structs into text and counts.

All of them are written with field paths (``a.name``) rather than lambdas
wherever possible: a path over an array of structs is pruned by the Parquet
reader to the one leaf it names, while a lambda or the size of the array
itself forces the whole struct to be read.  Emptiness is therefore tested on
the leaf's array, which has the same length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelflow.schema import SEP


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def struct_field(c: str | Column, key: str) -> Column:
    """One field of a struct; NULL when the struct is NULL."""
    return _col(c).getField(key)


def join_field(array: str | Column, key: str, sep: str = SEP) -> Column:
    """Join ``key`` of every element of an array of structs, in array order.

    A NULL element or NULL value leaves an empty slot (``a||b``); a NULL or
    empty array gives NULL.
    """
    names = _col(array).getField(key)
    return F.when(F.array_size(names) > 0, F.array_join(names, sep, ""))


def join_present_field(array: str | Column, key: str, sep: str = SEP) -> Column:
    """Join the non-NULL ``key`` values of an array of structs, skipping NULLs.

    An array whose values are all NULL gives ``''``; a NULL or empty array
    gives NULL.
    """
    names = _col(array).getField(key)
    return F.when(F.array_size(names) > 0, F.array_join(names, sep))


def join_strings(array: str | Column, sep: str = SEP) -> Column:
    """Join the non-NULL strings of an array; NULL or empty arrays give NULL."""
    a = _col(array)
    return F.when(F.array_size(a) > 0, F.array_join(a, sep))


def names_with_job(crew: str | Column, job: str, sep: str = SEP) -> Column:
    """Join the names of crew members whose ``job`` equals ``job`` exactly.

    A non-empty crew without such a member gives ``''``; a NULL or empty crew
    gives NULL.  The ``name`` and ``job`` leaves are walked side by side, so
    only they are read and the time grows in proportion to the crew.
    """
    c = _col(crew)
    names = c.getField("name")
    jobs = c.getField("job")
    picked = F.zip_with(names, jobs, lambda n, j: F.when(j == F.lit(job), F.coalesce(n, F.lit(""))))
    return F.when(F.array_size(names) > 0, F.array_join(picked, sep))


def element_count(array: str | Column, leaf: str | None = "name") -> Column:
    """Number of elements of an array, 0 when it is NULL.

    Counting one leaf's array (``a.name``) instead of the array itself keeps
    nested column pruning intact; the count is the same.
    """
    a = _col(array)
    target = a.getField(leaf) if leaf else a
    return F.coalesce(F.array_size(target), F.lit(0))
