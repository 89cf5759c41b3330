"""Command-line interface: ``python -m session_signals <command> --store FOLDER ...``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from session_signals import schemas
from session_signals.config import (
    DEFAULT_CLEANING_CONFIG,
    MAX_TOKENS,
    STUDY_WINDOW,
    Cleaning,
    StudyWindow,
)
from session_signals.functions.calendar import TradingCalendar
from session_signals.models.catalog import (
    FINANCIAL_TRANSFORMER,
    Model,
    onnx_model,
    token_weight_model,
    transformer_model,
)
from session_signals.operators.relevance import KeywordGate
from session_signals.plans.features import (
    export_coverage,
    export_features,
    run_all_stages,
)
from session_signals.plans.ingest import FILES_PER_CHUNK, load_feeds, quarantine_feeds
from session_signals.plans.maintenance import (
    backfill_year,
    compact_store,
    merge_feeds,
    reprocess_quarantined,
    repair_scores,
)
from session_signals.plans.scoring import score_store
from session_signals.session import build_session
from session_signals.sources.feeds import Feeds, stream_feeds
from session_signals.sources.store import NewsStore
from session_signals.streaming.features import feeds_to_features_stream


class Commands:
    """CLI commands, one per public method. Each method's docstring is used as its help text."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace) -> None:
        self._spark = spark
        self._options = options
        self._store = NewsStore(spark, options.store)

    def ingest(self) -> None:
        """Load feeds into the raw table, or go on with an interrupted load."""
        options = self._options
        chunk_limits = options.files_per_chunk, options.rows_per_chunk
        load_feeds(
            self._store, self._feeds(), options.append, *self._rules(), *chunk_limits
        )

    def score(self) -> None:
        """Score the relevant articles that have no score yet."""
        score_store(self._store, self._gate(), self._model())

    def features(self) -> None:
        """Export the sentiment features per trading session as CSV."""
        csv_path = self._options.output or self._store.features_csv
        export_features(
            self._store.scores.read(), self._calendar(), csv_path, self._window()
        )

    def coverage(self) -> None:
        """Export the weekly counts of relevant articles per feed as CSV."""
        csv_path = self._options.output or self._store.coverage_csv
        export_coverage(self._store.raw.read(), self._gate(), csv_path)

    def run(self) -> None:
        """Ingest, score and export the features."""
        settings = (self._gate(), self._model(), self._calendar())
        run_all_stages(
            self._store, self._feeds(), *settings, self._options.append, *self._rules()
        )

    def stream(self) -> None:
        """Follow the feed folders and keep articles, scores and features current."""
        feed_stream = stream_feeds(
            self._spark, self._feeds(), self._options.files_per_batch
        )
        settings = (self._gate(), self._model(), self._calendar(), *self._rules())
        feeds_to_features_stream(
            feed_stream, self._store, *settings, self._options.interval
        ).awaitTermination()

    def quarantine(self) -> None:
        """Keep the feed rows that a load skips, each with its reason."""
        quarantine_feeds(self._store, self._feeds(), self._window())

    def readmit(self) -> None:
        """Load quarantined rows by their publication time, or under a wider window."""
        reprocess_quarantined(self._store, *self._rules())

    def merge(self) -> None:
        """Insert only those articles of an overlapping delivery that the raw table lacks."""
        merge_feeds(self._store, self._feeds(), *self._rules())

    def backfill(self) -> None:
        """Replace one year's articles by a reissued delivery and drop their old scores."""
        if self._options.year is None:
            raise SystemExit("a backfill needs --year")
        backfill_year(self._store, self._feeds(), self._options.year, *self._rules())

    def repair(self) -> None:
        """Delete orphaned scores, rescore broken ones and add the missing ones."""
        repair_scores(self._store, self._gate(), self._model())

    def compact(self) -> None:
        """Rewrite all articles and scores, or one year's, into few files ordered by time."""
        compact_store(self._store, self._options.year)

    def adopt(self) -> None:
        """Start a new store from existing Parquet tables, without copying them."""
        self._store.adopt(self._options.raw, self._options.scores)

    def unused(self) -> None:
        """List the folders of replaced or unfinished writes, which can be removed."""
        for table in self._store.tables():
            for folder in table.unused_folders():
                print(folder)

    def _read(self, path: str, schema: StructType) -> DataFrame:
        return self._spark.read.schema(schema).parquet(path)

    def _feeds(self) -> Feeds:
        feeds = dict(self._options.feed)
        if len(feeds) < len(self._options.feed):
            raise SystemExit("every --feed needs a name of its own")
        return feeds

    def _window(self) -> StudyWindow:
        return StudyWindow(self._options.first_day, self._options.last_day)

    def _rules(self) -> tuple[StudyWindow, Cleaning]:
        return self._window(), Cleaning(
            self._options.max_text_chars, self._options.publisher_keys
        )

    def _gate(self) -> KeywordGate:
        if path := self._options.keywords:
            return KeywordGate.from_keywords(self._read(path, schemas.KEYWORDS))
        return KeywordGate()

    def _calendar(self) -> TradingCalendar:
        path = self._options.closures
        closures_df = self._read(path, schemas.CLOSURES) if path else None
        return TradingCalendar.for_window(self._window(), closures_df)

    def _model(self) -> Model:
        name = self._options.model
        limits = (self._options.max_tokens, self._options.batch_size)
        if path := self._options.weights:
            return token_weight_model(
                self._read(path, schemas.WEIGHTS), name or "base", *limits
            )
        if folder := self._options.onnx:
            return onnx_model(folder, name or FINANCIAL_TRANSFORMER, *limits)
        return transformer_model(name or FINANCIAL_TRANSFORMER, *limits)


def _named_path(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if not name or not path:
        raise argparse.ArgumentTypeError(f"expected NAME=PATH, got {text}")
    return name, path


def _positive(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError(f"expected a positive number, got {text}")
    return int(text)


_OPTIONS = {
    "--store": {
        "required": True,
        "help": "folder of the store, on any file system Spark reaches",
    },
    "--master": {"help": "Spark master; leave it out under spark-submit"},
    "--feed": {
        "required": True,
        "action": "append",
        "type": _named_path,
        "metavar": "NAME=PATH",
        "help": "a feed's Parquet file, folder or glob; repeat for each feed",
    },
    "--first-day": {
        "type": date.fromisoformat,
        "default": STUDY_WINDOW.first_day,
        "help": "default: %(default)s",
    },
    "--last-day": {
        "type": date.fromisoformat,
        "default": STUDY_WINDOW.last_day,
        "help": "default: %(default)s",
    },
    "--append": {
        "action": "store_true",
        "help": "add to the raw table instead of replacing it",
    },
    "--files-per-chunk": {
        "type": _positive,
        "default": FILES_PER_CHUNK,
        "help": "per commit",
    },
    "--rows-per-chunk": {
        "type": _positive,
        "help": "per commit; default: 500,000 for each core",
    },
    "--max-text-chars": {
        "type": _positive,
        "default": DEFAULT_CLEANING_CONFIG.max_text_chars,
        "help": "where cleaned texts are cut; default: %(default)s",
    },
    "--publisher-keys": {
        "type": lambda text: tuple(text.split(",")),
        "default": ",".join(DEFAULT_CLEANING_CONFIG.publisher_members),
        "help": "metadata members that name the publisher, in order; default: %(default)s",
    },
    "--max-tokens": {
        "type": _positive,
        "default": MAX_TOKENS,
        "help": "tokens of a text that the model reads; default: %(default)s",
    },
    "--batch-size": {
        "type": _positive,
        "help": "texts per model call; default: by the device",
    },
    "--keywords": {
        "help": "Parquet table of gate keywords; default: the built-in list"
    },
    "--closures": {
        "help": "Parquet table of exchange closures; default: the NYSE's holiday rules"
    },
    "--weights": {
        "help": "Parquet table of token weights; default: use a pretrained transformer"
    },
    "--onnx": {
        "help": "folder with an ONNX export of the transformer, to run without torch"
    },
    "--model": {
        "help": "model in the weights table, or the transformer's hub name or folder"
    },
    "--output": {"help": "CSV file to replace; default: a file in the store"},
    "--year": {"type": int, "help": "a UTC year"},
    "--files-per-batch": {
        "type": int,
        "default": 1_000,
        "help": "files per feed and batch",
    },
    "--interval": {
        "help": "such as '1 minute'; default: work off what has landed, then stop"
    },
    "--raw": {"help": "existing table of articles"},
    "--scores": {"help": "existing table of scores"},
}

_WINDOW_OPTIONS = ("--first-day", "--last-day")
_CLEANING_OPTIONS = (*_WINDOW_OPTIONS, "--max-text-chars", "--publisher-keys")
_FEED_OPTIONS = ("--feed", *_CLEANING_OPTIONS)
_SCORING_OPTIONS = (
    "--keywords",
    "--weights",
    "--onnx",
    "--model",
    "--max-tokens",
    "--batch-size",
)

_COMMAND_OPTIONS: dict[Callable[[Commands], None], tuple[str, ...]] = {
    Commands.ingest: (
        *_FEED_OPTIONS,
        "--append",
        "--files-per-chunk",
        "--rows-per-chunk",
    ),
    Commands.score: _SCORING_OPTIONS,
    Commands.features: (*_WINDOW_OPTIONS, "--closures", "--output"),
    Commands.coverage: ("--keywords", "--output"),
    Commands.run: (*_FEED_OPTIONS, "--append", *_SCORING_OPTIONS, "--closures"),
    Commands.stream: (
        *_FEED_OPTIONS,
        *_SCORING_OPTIONS,
        "--closures",
        "--files-per-batch",
        "--interval",
    ),
    Commands.quarantine: ("--feed", *_WINDOW_OPTIONS),
    Commands.readmit: _CLEANING_OPTIONS,
    Commands.merge: _FEED_OPTIONS,
    Commands.backfill: (*_FEED_OPTIONS, "--year"),
    Commands.repair: _SCORING_OPTIONS,
    Commands.compact: ("--year",),
    Commands.adopt: ("--raw", "--scores"),
    Commands.unused: (),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="session_signals",
        description="Turn news feeds into sentiment features per session.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, option_names in _COMMAND_OPTIONS.items():
        summary = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for name in ("--store", *option_names, "--master"):
            subparser.add_argument(name, **_OPTIONS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("session_signals").setLevel(logging.INFO)
    options.command(Commands(build_session(options.master), options))
