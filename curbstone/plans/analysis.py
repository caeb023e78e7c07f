"""The end-to-end analysis pipeline, from CSV extracts to stored results."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstone.cleaning.prepare import (
    CORRECTED,
    YEARS,
    CleaningStrategy,
    prepare,
    raw_preview,
)
from curbstone.models.classifiers import CANDIDATES
from curbstone.models.evaluation import (
    accuracy_table,
    compare_classifiers,
    predict_holdout,
)
from curbstone.models.examples import select_usable_tickets, with_split, with_target
from curbstone.operators.stacking import union_with_label
from curbstone.plans.publishing import standard_reports
from curbstone.session import run_concurrently
from curbstone.sources import files
from curbstone.sources.extracts import read_extracts
from curbstone.sources.scratch import materialize
from curbstone.sources.store import StoredTable
from curbstone.stats.features import feature_correlations

log = logging.getLogger(__name__)


def run_analysis(
    spark: SparkSession,
    extracts_dir: str,
    output_dir: str,
    years: Sequence[int] = YEARS,
    reading: CleaningStrategy = CORRECTED,
) -> DataFrame:
    """Load the extracts, build correlations, models and reports, and return the ``row_count`` per ``output_name``.

    Every output is a ``StoredTable`` in ``output_dir``, and downstream steps read the stored copy. Completed
    outputs are reused, so an interrupted run resumes where it stopped. For the same reason, new extracts,
    different years or a different cleaning strategy (``reading``) require a new output directory.
    """
    run = _AnalysisRun(spark, output_dir, years, reading)
    raw = run.ensure(
        "load_extracts",
        lambda: read_extracts(spark, extracts_dir).drop("file_name"),
        "fiscal_year",
    )
    prepared = run.prepare(raw)

    def compute_correlations() -> None:
        run.ensure("correlation_matrix", lambda: feature_correlations(raw))

    def evaluate_models() -> None:
        examples = run.model_input(prepared)
        split_df = with_split(examples)
        predictions = run.ensure(
            "combined_predictions", lambda: predict_holdout(materialize(split_df))
        )
        # Compute accuracy from the stored predictions so both reflect the same split, even after a restart.
        run.ensure(
            "compare_models", lambda: accuracy_table(predictions, list(CANDIDATES))
        )

    run_concurrently(
        spark,
        lambda step: step(),
        [evaluate_models, compute_correlations, lambda: run.report(raw, prepared)],
    )
    row_counts = {
        name: df.agg(F.count("*").alias("row_count"))
        for name, df in sorted(run.outputs.items())
    }
    return union_with_label(row_counts, "output_name")


def analyse_tickets(
    raw: DataFrame,
    output_dir: str,
    years: Sequence[int] = YEARS,
    reading: CleaningStrategy = CORRECTED,
) -> dict[str, DataFrame]:
    """Prepare loaded tickets, compare models and write reports, as in ``run_analysis``. Return the outputs by name."""
    run = _AnalysisRun(raw.sparkSession, output_dir, years, reading)
    prepared = run.prepare(raw)

    def evaluate_models() -> None:
        examples = run.model_input(prepared)
        run.ensure("compare_models", lambda: compare_classifiers(examples))

    run_concurrently(
        run.spark,
        lambda step: step(),
        [evaluate_models, lambda: run.report(raw, prepared)],
    )
    return dict(sorted(run.outputs.items()))


@dataclass(frozen=True)
class _AnalysisRun:
    """The settings and completed outputs of a resumable analysis run."""

    spark: SparkSession
    folder: str
    years: Sequence[int]
    reading: CleaningStrategy
    outputs: dict[str, DataFrame] = field(default_factory=dict)

    def __post_init__(self) -> None:
        path = f"{self.folder}/_settings"
        settings = f"years {sorted(set(self.years))}, {self.reading.name} reading"
        if not files.exists(self.spark, path):
            files.publish_text(self.spark, path, settings)
        if (saved_settings := files.read_text(self.spark, path)) != settings:
            raise ValueError(
                f"{self.folder} holds an analysis with other settings: {saved_settings}"
            )

    def prepare(self, raw: DataFrame) -> DataFrame:
        """Store and return the prepared tickets. Also writes a ``raw_preview`` table alongside the outputs."""
        self._stored("raw_preview", lambda: raw_preview(raw))
        return self.ensure(
            "prepare_tickets", lambda: prepare(raw, self.years, self.reading), "year"
        )

    def model_input(self, prepared: DataFrame) -> DataFrame:
        return self.ensure(
            "model_input",
            lambda: with_target(
                select_usable_tickets(prepared, clean=self.reading.county)
            ),
        )

    def report(self, raw: DataFrame, prepared: DataFrame) -> None:
        reports = standard_reports(raw, prepared)
        run_concurrently(
            self.spark, lambda name: self.ensure(name, lambda: reports[name]), reports
        )

    def ensure(
        self, name: str, build: Callable[[], DataFrame], partition_by: str | None = None
    ) -> DataFrame:
        """Return the stored output ``name``, building and writing it first unless a previous run completed it."""
        self.outputs[name] = self._stored(name, build, partition_by)
        return self.outputs[name]

    def _stored(
        self, name: str, build: Callable[[], DataFrame], partition_by: str | None = None
    ) -> DataFrame:
        table = StoredTable(self.spark, f"{self.folder}/{name}", partition_by)
        if table.exists():
            log.info("Keeping %s, which an earlier run finished", table.path)
        else:
            table.write(build())
        return table.read()
