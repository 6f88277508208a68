"""Key-building functions used by the listing model and the zone layout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def composite_key(sep: str, *parts: Column | str) -> Column:
    """Join the parts with ``sep``, skipping nulls; all nulls give ''."""
    return F.concat_ws(sep, *[_col(p) for p in parts])


def join_ids(array_of_structs: Column | str, field: str = "id", sep: str = "|") -> Column:
    """Join a field of every array element in array order.

    A null field is written as the text ``null``; a null or empty array gives null.
    """
    arr = _col(array_of_structs)
    return F.when(F.size(arr) > 0, F.array_join(arr.getField(field), sep, "null"))


def first_element_field(array_of_structs: Column | str, field: str) -> Column:
    """A field of the first element; null for a null or empty array, never an error."""
    return F.get(_col(array_of_structs), 0).getField(field)


def batch_date_text(date: Column | str) -> Column:
    """The batch date as ISO text, YYYY-MM-DD."""
    return F.date_format(_col(date), "yyyy-MM-dd")


def feed_name(endpoint: Column | str) -> Column:
    """The endpoint with every '-' turned into '_', as used in zone folders."""
    return F.translate(_col(endpoint), "-", "_")
