"""Helper to avoid repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap a ``select`` or ``withColumn`` expression so downstream filters do not re-evaluate it.

    Predicate pushdown inlines a projected expression into the filter once per reference. A filter
    on a generator's output cannot be pushed down, so a single-element ``explode`` prevents this.
    """
    return explode(array(expr))
