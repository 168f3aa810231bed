"""Column helpers shared by the other expression modules."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, from_json, lit, transform

type ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote and escape a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Build a single literal from a large array or map; ``lit`` would build one expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark re-evaluates shared expressions in array functions."""
    return transform(array(value), lambda bound: body(bound))[0]
