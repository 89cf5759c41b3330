"""Count metrics collected during a job's write, avoiding a separate pass over the data."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation


class ObservedCounts:
    """Observe counts on a DataFrame. Run an action on ``rows`` before calling ``result``."""

    def __init__(self, df: DataFrame, counts: Sequence[Column]) -> None:
        self._observation = Observation()
        self._plain, self._counts = df, counts
        self.rows = df.observe(self._observation, *counts)

    def result(self) -> Counter:
        return Counter(self._observation.get)

    def recount(self) -> Counter:
        """Recompute the counts in a separate pass.

        Spark loses metrics that were observed upstream of an empty shuffle.
        """
        return Counter(self._plain.agg(*self._counts).first().asDict())
