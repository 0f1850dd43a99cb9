"""Reusable column expressions.

All are compositions of built-in functions, so they stay inside whole-stage
code generation and never move rows into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def int_text(col: Column | str) -> Column:
    """Read a text column as an integer after trimming blanks; anything else is NULL."""
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast("int"))


def missing_name(col: Column | str) -> Column:
    """NULL for names that are missing in disguise: null, blank, 'nan' or 'None'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~((F.trim(c) == "") | c.isin("nan", "None")), c)


def first_field(arr: Column | str, field: str) -> Column:
    """A field of an array's first struct element, NULL when the array is null or empty."""
    a = F.col(arr) if isinstance(arr, str) else arr
    return F.get(a, 0).getField(field)


def seeded_hash(*parts: Column | str) -> Column:
    """A reproducible 64-bit hash of the parts, independent of partitioning.

    Used to draw random orders: sorting by it gives the same permutation on any
    cluster layout, unlike ``rand()`` whose stream depends on the partition.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.xxhash64(*cols)
