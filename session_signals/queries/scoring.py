"""Queries that score stored articles and report on the backlog and score quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from session_signals.models import calibration, text_models
from session_signals.models.catalog import Model, transformer_model
from session_signals.operators import explanations, score_audits, scoring
from session_signals.operators.sampling import estimate_backlog_sentiment
from session_signals.operators.sketches import find_frequent_terms
from session_signals.plans.scoring import MODEL_SCORES_SCHEMA, score_backlog
from session_signals.queries.tables import Tables
from session_signals.sources.parquet_table import ParquetTable
from session_signals.sources.scratch import new_scratch_path
from session_signals.sources.store import NewsStore


def _score_and_read_new_rows(tables: Tables, model: Model) -> DataFrame:
    score_table = tables.new_store(with_scores=True).scores
    return score_table.read_commits(
        score_backlog(tables.raw(), score_table, tables.gate(), model).commits
    )


def score_news(spark: SparkSession, folder: str) -> DataFrame:
    """Score the backlog with the base model, and return the rows added to the score table."""
    tables = Tables(spark, folder)
    return _score_and_read_new_rows(tables, tables.model())


def score_news_transformer(spark: SparkSession, folder: str) -> DataFrame:
    """Score the backlog with the pretrained transformer, which must be available on executors."""
    return _score_and_read_new_rows(Tables(spark, folder), transformer_model())


def score_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Score all relevant articles into an empty store, stopping after one chunk and resuming."""
    tables = Tables(spark, folder)
    raw_df = tables.raw()
    keyword_filter = tables.gate()
    model = tables.model()
    root = tables.new_store().root
    score_backlog(
        raw_df,
        NewsStore(spark, root).scores,
        keyword_filter,
        model,
        min_chunks=3,
        max_chunks=1,
    )
    reopened_table = NewsStore(spark, root).scores
    score_backlog(raw_df, reopened_table, keyword_filter, model)
    return reopened_table.read()


def rescore_with_new_model(spark: SparkSession, folder: str) -> DataFrame:
    """Rescore relevant articles into a new table with the candidate model and join prior labels."""
    tables = Tables(spark, folder)
    candidate_table = ParquetTable(
        spark, new_scratch_path(spark, "candidate-scores"), MODEL_SCORES_SCHEMA
    )
    score_backlog(
        tables.raw(), candidate_table, tables.gate(), tables.model("candidate")
    )
    previous_labels_df = tables.scores().select(
        "raw_id", col("sentiment_label").alias("previous_label")
    )
    return candidate_table.read().join(previous_labels_df, "raw_id", "left")


def classify_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the base model's label, confidence and signed score for every stored article."""
    tables = Tables(spark, folder)
    texts_df = tables.raw().select("raw_id", "text")
    return scoring.classify(texts_df, tables.model().load()).drop("text")


def score_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Return sentence-level sentiment statistics and the overall score per relevant article."""
    tables = Tables(spark, folder)
    relevant_df = tables.articles().where(tables.gate().passes())
    return explanations.compute_sentence_scores(relevant_df, tables.model().load())


def word_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each word's effect on the base model's scores for relevant articles."""
    tables = Tables(spark, folder)
    relevant_df = tables.articles().where(tables.gate().passes())
    return explanations.word_influence(relevant_df, tables.model().load())


def unscored_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Return unscored articles. The next scoring run processes those flagged ``is_relevant``."""
    tables = Tables(spark, folder)
    unscored_df = scoring.find_unscored_articles(
        tables.raw().select(*scoring.ARTICLE_COLUMNS), tables.scores()
    )
    return unscored_df.withColumn("is_relevant", tables.gate().passes())


def relevance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of the newspaper subset passes the keyword filter and is still unscored."""
    tables = Tables(spark, folder)
    return scoring.relevance_report(tables.raw(), tables.scores(), tables.gate())


def scoring_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return row counts for the next scoring run."""
    tables = Tables(spark, folder)
    return scoring.scoring_backlog(tables.raw(), tables.scores(), tables.gate())


def estimate_backlog_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the sentiment of each subset's backlog from a random sample."""
    tables = Tables(spark, folder)
    return estimate_backlog_sentiment(
        tables.raw(), tables.scores(), tables.gate(), tables.model().load()
    )


def label_sign_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the expected sign of each stored label variant and count mismatched scores."""
    return score_audits.label_sign_audit(Tables(spark, folder).scores())


def classifier_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate stored labels against human-reviewed labels, per subset and class."""
    tables = Tables(spark, folder)
    return score_audits.classifier_accuracy(tables.scores(), tables.verdicts())


def score_distribution_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure year-over-year drift in each subset's score distribution."""
    return score_audits.score_drift(Tables(spark, folder).scores())


def approx_frequent_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Find the approximate most frequent terms in positive, negative and neutral articles."""
    tables = Tables(spark, folder)
    return find_frequent_terms(tables.articles(), tables.scores())


def calibrate_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a confidence-to-accuracy calibration, and apply it to every stored score."""
    tables = Tables(spark, folder)
    calibrator = calibration.fit_calibration(tables.scores(), tables.verdicts())
    calibrator.save(new_scratch_path(spark, "calibration"))
    return calibration.calibrate_scores(tables.scores(), calibrator)


def distil_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """A cheap classifier trained on the stored labels before 2023, applied to later articles."""
    tables = Tables(spark, folder)
    model_path = new_scratch_path(spark, "distilled-model")
    return text_models.distil_classifier(tables.articles(), tables.scores(), model_path)
