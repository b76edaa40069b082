"""Job reporting: excluded row counts, per-step losses and metrics."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if

from fitloom.sources.folders import Folder
from fitloom.sources.stored import StoredTable
from fitloom.sources.tables import create_local_dataframe

log = logging.getLogger("fitloom")


def report_excluded_rows(results: Folder, df: DataFrame, is_used: Column) -> None:
    """Log how many input rows a job can't use, and keep the counts in ``input_rows.json``."""
    report_row_counts(results, *df.agg(count("*"), count_if(is_used)).first())


def report_row_counts(results: Folder, total: int, used: int) -> None:
    """Like ``report_excluded_rows``, but with precomputed counts."""
    results.write_json(
        "input_rows.json", {"read": total, "used": used, "left_out": total - used}
    )
    log.info(
        "left out %d of %d input rows; results go to %s",
        total - used,
        total,
        results.path,
    )


def write_losses(results: Folder, losses: Iterable[float]) -> DataFrame:
    """Write one loss per step to the ``losses`` table, numbering steps from 0."""
    losses_df = create_local_dataframe(
        results.spark, enumerate(losses), "step bigint, loss double"
    )
    StoredTable(results / "losses").replace(losses_df.coalesce(1))
    return losses_df


def write_metrics(results: Folder, metrics_df: DataFrame) -> DataFrame:
    """Keep a one-row report in ``measures.json`` and return it without computing it again."""
    row = metrics_df.first()
    results.write_json("measures.json", row.asDict())
    log.info("%s; results are in %s", row.asDict(), results.path)
    return create_local_dataframe(results.spark, [row], metrics_df.schema)
