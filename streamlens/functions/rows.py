"""Column expressions for reshaping rows and controlling query plans."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, get, inline, lit, struct


def pushdown_barrier(expr: Column) -> Column:
    """Prevent predicate pushdown from duplicating an expensive expression in downstream filters.

    Spark pushes a filter below a projection by inlining the projected expression, but it does not
    push down filters on a generator's output.
    """
    return explode(array(expr))


def codegen_parameter(value: int, anchor_col: Column) -> Column:
    """Wrap a literal that changes between batches so that the generated code can be reused.

    Spark inlines numeric literals in generated code, and would compile a new class for every batch. An array is
    passed by reference instead. The index is always 0, but depends on ``anchor_col`` to prevent constant folding.
    """
    return get(array(lit(value).cast("bigint")), F.hash(anchor_col).bitwiseAND(0))


def unpivot_values(
    key_col: str, value_col: str, values: Mapping[str, Column]
) -> Column:
    """Emit one row per entry of ``values``, with its key in ``key_col`` and its value in ``value_col``."""
    return inline(
        array(
            *[
                struct(lit(key).alias(key_col), value.alias(value_col))
                for key, value in values.items()
            ]
        )
    )
