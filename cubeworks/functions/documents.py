"""Nested documents as maps of maps, and merging one into another."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def merged(old: Column, new: Column, depth: int) -> Column:
    """``old`` with what ``new`` says; both are maps nested ``depth`` deep, or null if absent.

    Keys of either are kept at every level. Where both have a value, the new one counts; a null
    replaces nothing, but adds its key if that was missing.
    """
    def pick(_: Column, before: Column, after: Column) -> Column:
        return merged(before, after, depth - 1) if depth > 1 else F.coalesce(after, before)

    return (F.when(old.isNull(), new).when(new.isNull(), old)
            .otherwise(F.map_zip_with(old, new, pick)))
