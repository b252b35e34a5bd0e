"""Shared setup of the permit jobs: the cleaned cases and the state fitted on them.

``PermitStudy`` reads the input tables of one data folder with their declared
schemas and derives, lazily and once, what most jobs start from: durations,
the delay cutoff, the type vocabulary, holder volumes, the canonical model
inputs and the current logged score of each approval.  Scalars (cutoff,
vocabulary) are small aggregates brought to the driver; everything that
grows with the data stays a DataFrame.
"""

from __future__ import annotations

import math
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens import settings as S
from delaylens.functions import dates, encoding
from delaylens.functions import values as V
from delaylens.operators import clean, encoders, scores, trees
from delaylens.sources import tables

# Shared pieces of the DuckDB reference SQL used by the tests: durations,
# cutoff, vocabulary and the current logged score.
CASES_SQL = """cases AS (
  SELECT *,
    CAST(floor((epoch_us(approval_issue_date) - epoch_us(approval_create_date)) / 86400000000.0::DOUBLE) AS INTEGER)
      AS days_to_approval,
    CAST(year(approval_issue_date) AS INTEGER) AS issue_year,
    (gis_latitude IS NOT NULL AND gis_longitude IS NOT NULL) AS in_modeling
  FROM approvals)"""
CUTOFF_SQL = """cutoff AS (
  SELECT quantile_cont(days_to_approval, 0.75) AS c FROM cases
  WHERE issue_year = 2024 AND days_to_approval >= 0)"""
VOCAB_SQL = """vocab AS (
  SELECT approval_type AS t, count(*) AS vn FROM cases
  WHERE issue_year = 2024 AND days_to_approval >= 0 AND approval_type IS NOT NULL AND approval_type <> 'Other'
  GROUP BY approval_type ORDER BY count(*) DESC, approval_type LIMIT 15)"""
LABELLED_SQL = """labelled AS (
  SELECT cases.*, CASE WHEN days_to_approval > (SELECT c FROM cutoff) THEN 1 ELSE 0 END AS y
  FROM cases WHERE days_to_approval >= 0 AND in_modeling)"""
CURRENT_SQL = """current_scores AS (
  SELECT approval_id, model_name, proba FROM (
    SELECT *, row_number() OVER (PARTITION BY approval_id, model_name
                                 ORDER BY scored_at DESC, prediction_id DESC) AS rn
    FROM predictions) WHERE rn = 1 AND proba IS NOT NULL)"""
TEST_SCORED_SQL = """test_scored AS (
  SELECT l.*, s.model_name, s.proba, CASE WHEN s.proba >= 0.5 THEN 1 ELSE 0 END AS pred
  FROM labelled l JOIN current_scores s ON l.approval_id = s.approval_id
  WHERE l.issue_year = 2025)"""


# Fitted scalars per (application, input version, parameters); see PermitStudy.fitted.
_FITTED: dict[tuple, object] = {}


def with_sql(*parts: str, select: str) -> str:
    return "WITH " + ",\n".join(parts) + "\n" + select


#: Model rows of a smaller approvals file are not dealt anew.
SMALL_BYTES = 4 << 20
#: Bytes of the approvals file whose model rows make up one written part, at most.
PART_BYTES = 32 << 20


class PermitStudy:
    """Cases of one data folder and the state fitted on its training year."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        train_year: int = S.TRAIN_YEAR,
        test_year: int = S.TEST_YEAR,
        quantile: float = S.DELAY_QUANTILE,
        top_k: int = S.TOP_TYPES,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.train_year = train_year
        self.test_year = test_year
        self.quantile = quantile
        self.top_k = top_k

    # --- inputs -----------------------------------------------------------

    @cached_property
    def raw(self) -> DataFrame:
        return tables.approvals(self.spark, self.data_dir)

    @cached_property
    def cases(self) -> DataFrame:
        return clean.with_durations(self.raw)

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.data_dir, name)

    # --- row sets ---------------------------------------------------------

    @property
    def train_full(self) -> DataFrame:
        return clean.full_rows(clean.in_year(self.cases, self.train_year))

    @property
    def train_modeling(self) -> DataFrame:
        return clean.modeling_rows(clean.in_year(self.cases, self.train_year))

    @property
    def test_full(self) -> DataFrame:
        return clean.full_rows(clean.in_year(self.cases, self.test_year))

    @property
    def test_modeling(self) -> DataFrame:
        return clean.modeling_rows(clean.in_year(self.cases, self.test_year))

    def modeling(self) -> DataFrame:
        """Modeling rows of both periods with their split name."""
        periods = clean.issued_in(self.train_year) | clean.issued_in(self.test_year)
        return clean.modeling_rows(self.cases.where(periods)).withColumn(
            "split", clean.split_name(self.train_year, self.test_year)
        )

    # --- fitted state -----------------------------------------------------

    def fitted(self, name: str, compute):
        """Fitted state, computed once per application and version of the approvals file.

        The key holds the file's path, size and modification time, so a
        changed input is always fitted again.
        """
        key = self._fitted_key(name)
        if key not in _FITTED:
            _FITTED[key] = compute()
        return _FITTED[key]

    def is_fitted(self, name: str) -> bool:
        return self._fitted_key(name) in _FITTED

    def _fitted_key(self, name: str) -> tuple:
        return (
            self.spark.sparkContext.applicationId,
            tables.file_version(self.spark, tables.table_path(self.data_dir, "approvals")),
            self.train_year, self.quantile, self.top_k, name,
        )

    @cached_property
    def cutoff(self) -> float:
        return self.fitted("cutoff", lambda: clean.delay_cutoff(self.cases, self.train_year, self.quantile))

    @cached_property
    def vocabulary(self) -> list[str]:
        return self.fitted("vocabulary", lambda: encoders.type_vocabulary(self.train_full, self.top_k))

    @cached_property
    def holder_counts(self) -> DataFrame:
        return encoders.holder_counts(self.train_modeling)

    def labelled(self, df: DataFrame, name: str = "y") -> DataFrame:
        return clean.label_delayed(df, self.cutoff, name)

    def collapsed(self, df: DataFrame, name: str = "type_grouped") -> DataFrame:
        return df.withColumn(name, encoders.collapse(S.TYPE, self.vocabulary))

    # --- model inputs -----------------------------------------------------

    def model_inputs(self, df: DataFrame, saved_counts: DataFrame | None = None) -> DataFrame:
        """Add the canonical encoder inputs to approval rows.

        The holder volume is the training-year count of the exact holder
        text; unseen and missing holders get 0.  ``saved_counts``, a stored
        table of an earlier training run, is used instead when given.
        """
        if saved_counts is not None:
            counts = saved_counts.withColumnRenamed("n", "_holder_n")
        else:
            counts = self.fitted(
                "holder_counts_checkpointed",
                lambda: encoders.checkpoint_lookup(self.holder_counts.withColumnRenamed("n", "_holder_n")),
            )
        with_counts = encoders.lookup_join(df, counts, S.HOLDER, ["_holder_n"], checkpointed=True)
        return with_counts.withColumns(
            {
                encoding.IN_TYPE: F.col(S.TYPE),
                encoding.IN_MONTH: dates.month_of(S.CREATED),
                encoding.IN_LAT: F.col(S.LAT),
                encoding.IN_LON: F.col(S.LON),
                encoding.IN_PROJECT: F.col(S.PROJECT).isNotNull(),
                encoding.IN_TRACK: F.col(S.TRACK),
                encoding.IN_AMOUNT: V.parse_amount(S.VALUATION),
                encoding.IN_SCOPE_LEN: V.text_length(S.SCOPE).cast("double"),
                encoding.IN_HOLDER_VOLUME: F.coalesce(F.col("_holder_n"), F.lit(0)).cast("double"),
            }
        ).drop("_holder_n")

    def spread(self, rows: DataFrame) -> DataFrame:
        """Deal model rows to equal parts, as many for each core, before they are written.

        Few tasks read a file of few row groups; written as they come, its rows
        would be held and passed over by as few tasks in every round of a fit.
        """
        size = tables.file_version(self.spark, tables.table_path(self.data_dir, "approvals"))[1]
        cores = self.spark.sparkContext.defaultParallelism
        return rows if size < SMALL_BYTES else rows.repartition(cores * math.ceil(size / (cores * PART_BYTES)))

    # --- fixed models and logged scores -------------------------------------

    def tree_models(self) -> list[trees.TreeModel]:
        """Every fixed model, loaded once per application and version of the model tables."""
        versions = tuple(
            tables.file_version(self.spark, tables.table_path(self.data_dir, t))
            for t in ("delay_models", "model_features", "tree_nodes")
        )
        key = (self.spark.sparkContext.applicationId, versions, "tree_models")
        if key not in _FITTED:
            _FITTED[key] = trees.load_models(*tables.model_tables(self.spark, self.data_dir))
        return _FITTED[key]

    def tree_model(self, name: str) -> trees.TreeModel:
        for model in self.tree_models():
            if model.name == name:
                return model
        raise ValueError(f"unknown model {name!r}")

    @cached_property
    def current_scores(self) -> DataFrame:
        return scores.current_scores(tables.predictions(self.spark, self.data_dir))

    def test_scored_logged(self, model_name: str | None = None) -> DataFrame:
        """Test modeling rows with label ``y`` and their current logged score.

        One row per (approval row, model); rows without a current score are
        left out.  ``pred`` applies the deployed threshold.
        """
        return self.scored_logged(self.test_modeling, model_name)

    def scored_logged(self, rows: DataFrame, model_name: str | None = None) -> DataFrame:
        current = self.current_scores
        if model_name is not None:
            current = current.where(F.col("model_name") == model_name)
        labelled = self.labelled(rows)
        return labelled.join(current, on=S.ID, how="inner").withColumn(
            "pred", scores.decide(F.col("proba"), S.THRESHOLD)
        )
