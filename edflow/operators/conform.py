"""Loads whose column types have drifted, brought to one schema."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

OPTIONAL_TEXT = ("site", "disposition_raw", "disposition")


def conform_types(load: DataFrame, schema: StructType, optional: Collection[str] = OPTIONAL_TEXT) -> DataFrame:
    """The columns of ``schema`` in its order and types; a missing ``optional`` one is null, any other an error.

    Times written as text keep their wall clock.  Columns that ``schema`` doesn't name are left out.
    """
    missing = [f.name for f in schema if f.name not in load.columns and f.name not in optional]
    if missing:
        raise ValueError(f"load lacks the columns {', '.join(missing)}")
    return load.select(*[(F.col(f.name) if f.name in load.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])


def conform_loads(loads: Iterable[DataFrame], schema: StructType, optional: Collection[str] = OPTIONAL_TEXT) -> DataFrame:
    """All rows of the loads as one table of ``schema``."""
    return reduce(DataFrame.unionByName, (conform_types(load, schema, optional) for load in loads))
