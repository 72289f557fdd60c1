"""Jobs that validate, clean, standardise and sample silver data."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count

from ridelake.operators import quality
from ridelake.operators.filters import sample_by_key
from ridelake.sources.lake import write_and_read_back, write_and_count

log = logging.getLogger(__name__)


class QualityGateResult(NamedTuple):
    """The saved quality report and the processing days that failed the quality gate."""

    report: DataFrame
    failed_days: list[date]


class CleaningCounts(NamedTuple):
    """Row counts by cleaning outcome. They sum to the input row count."""

    clean: int
    rejected: int
    dropped_repeats: int


def daily_quality_gate(
    silver: DataFrame,
    report: str,
    max_bad_share: float = 0.1,
    mode: str = "errorifexists",
) -> QualityGateResult:
    """Write the quality report and log the days that failed, without failing the job."""
    report_df = write_and_read_back(
        quality.quality_by_day(silver, max_bad_share), report, mode=mode
    )
    failed_rows = sorted(report_df.filter(~col("passed")).collect())
    for row in failed_rows:
        log.warning(
            "%s failed: %d bad rows of %d",
            row.process_date,
            row.bad_rows,
            row.row_count,
        )
    return QualityGateResult(report_df, [row.process_date for row in failed_rows])


def standardise_silver(
    silver: DataFrame, table: str, mode: str = "errorifexists"
) -> DataFrame:
    """Write silver with keys trimmed, times parsed, coordinates fixed and invalid values removed."""
    return write_and_read_back(quality.standardise_rides(silver), table, mode=mode)


def clean_silver(
    silver: DataFrame, clean: str, rejected: str, mode: str = "errorifexists"
) -> CleaningCounts:
    """Split silver into clean and rejected tables.

    Valid rows are typed and deduplicated by key. Invalid rows are written unchanged, along with
    the validation rules they failed.
    """
    valid_df, _ = quality.clean_rides(silver)
    observation = Observation()
    _, invalid_df = quality.clean_rides(
        silver.observe(observation, count("*").alias("rows"))
    )
    rows_written = write_and_count(valid_df, clean, mode), write_and_count(
        invalid_df, rejected, mode
    )
    counts = CleaningCounts(
        *rows_written, dropped_repeats=observation.get["rows"] - sum(rows_written)
    )
    log.info("%d clean rides, %d rejected rows, %d dropped repeats", *counts)
    return counts


def exploration_sample(
    silver: DataFrame,
    sample: str,
    fraction: float = 0.05,
    seed: int = 0,
    mode: str = "errorifexists",
) -> DataFrame:
    """Write a deterministic sample by ride key, including all duplicates of each sampled ride."""
    return write_and_read_back(sample_by_key(silver, fraction, seed), sample, mode=mode)
