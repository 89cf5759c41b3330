"""Readers for a folder of input tables, each a Parquet file or folder named ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from session_signals import schemas
from session_signals.functions.calendar import TradingCalendar
from session_signals.models.catalog import Model, token_weight_model
from session_signals.operators.relevance import KeywordGate
from session_signals.sources.feeds import Feeds, read_feeds
from session_signals.sources.scans import repartition_small_scan
from session_signals.sources.scratch import new_scratch_path
from session_signals.sources.store import NewsStore

FEED_TABLES = ("feed_headlines", "feed_newspaper", "feed_forum")
RAW_TABLE = "news_raw"
SCORE_TABLE = "news_scored"


@dataclass(frozen=True)
class Tables:
    """Read-only table access with explicit schemas. Lookup tables load as domain objects."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))

    def feeds(self, *names: str) -> Feeds:
        """Map the given feed names to their paths, defaulting to all three feeds."""
        return {name: self.path(name) for name in names or FEED_TABLES}

    def delivered(self) -> DataFrame:
        return repartition_small_scan(read_feeds(self.spark, self.feeds()))

    def raw(self) -> DataFrame:
        return self._read(RAW_TABLE, schemas.RAW)

    def articles(self) -> DataFrame:
        """Read the raw table, repartitioned if small, for queries that parse text or metadata."""
        return repartition_small_scan(self.raw())

    def relevant(self) -> DataFrame:
        return self.raw().where(self.gate().passes())

    def scores(self) -> DataFrame:
        return self._read(SCORE_TABLE, schemas.SCORES)

    def verdicts(self) -> DataFrame:
        return self._read("reviewed_labels", schemas.VERDICTS)

    def prices(self) -> DataFrame:
        return self._read("index_prices", schemas.PRICES)

    def gate(self) -> KeywordGate:
        return KeywordGate.from_keywords(self._read("gate_keywords", schemas.KEYWORDS))

    def closures(self) -> DataFrame:
        return self._read("exchange_closures", schemas.CLOSURES)

    def calendar(self) -> TradingCalendar:
        return TradingCalendar.from_closures(self.closures())

    def model(self, name: str = "base", **limits: int) -> Model:
        return token_weight_model(
            self._read("model_weights", schemas.WEIGHTS), name, **limits
        )

    def new_store(self, with_raw: bool = False, with_scores: bool = False) -> NewsStore:
        """Create a store in the shared scratch folder, optionally seeded from the input tables."""
        return NewsStore(self.spark, new_scratch_path(self.spark, "store")).adopt(
            raw=self.path(RAW_TABLE) if with_raw else None,
            scores=self.path(SCORE_TABLE) if with_scores else None,
        )
