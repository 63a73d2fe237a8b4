"""Convert raw exports to canonical CSV files at fixed locations in the warehouse."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from touchledger.operators import canonical
from touchledger.operators.deliveries import require_columns
from touchledger.runtime import run_concurrently
from touchledger.sources import csv_files
from touchledger.sources.warehouse import CANONICAL_EVENTS, CANONICAL_SPEND, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestResult:
    """The CSV output folder, the rows read back from it, and the input and output row counts."""

    folder: str
    rows: DataFrame
    rows_before: int
    rows_after: int


def ingest_campaigns(
    warehouse: Warehouse,
    export_df: DataFrame,
    start: datetime = canonical.TIMELINE_START,
    step: timedelta = canonical.TIMELINE_STEP,
) -> IngestResult:
    """Write the campaign export as canonical events, overwriting any previous output."""
    if step <= timedelta(0) or step.microseconds or start.microsecond:
        raise ValueError(
            "the timeline must start on a whole second and advance by whole seconds"
        )
    conformed_df = _add_missing_columns(
        export_df, canonical.CAMPAIGN_INPUTS, "campaign export"
    )
    require_columns(export_df, ["customer_id"], "the campaign export's lines")
    transform = partial(canonical.canonical_events, conformed_df, start, step)
    return _ingest(
        warehouse,
        CANONICAL_EVENTS,
        transform,
        canonical.count_dropped_contacts(conformed_df),
    )


def ingest_spend(
    warehouse: Warehouse, export_df: DataFrame, date_formats: Sequence[str] = ()
) -> IngestResult:
    """Write the spend export as canonical spend, overwriting any previous output."""
    conformed_df = _add_missing_columns(
        export_df, canonical.SPEND_INPUTS, "spend export"
    )
    transform = partial(canonical.canonical_spend, conformed_df, date_formats)
    counts_df = canonical.count_dropped_spend(conformed_df, date_formats)
    return _ingest(warehouse, CANONICAL_SPEND, transform, counts_df)


def _add_missing_columns(
    export_df: DataFrame, expected_columns: Sequence[str], source_name: str
) -> DataFrame:
    missing_columns = [
        name for name in expected_columns if name not in export_df.columns
    ]
    if missing_columns:
        log.warning(
            "the %s lacks the columns %s; they count as empty",
            source_name,
            ", ".join(missing_columns),
        )
    return export_df.withColumns(
        {name: lit(None).cast("string") for name in missing_columns}
    )


def _ingest(
    warehouse: Warehouse,
    name: str,
    transform: Callable[[], DataFrame],
    counts_df: DataFrame,
) -> IngestResult:
    counts, output_df = run_concurrently(
        warehouse.spark,
        counts_df.first,
        lambda: csv_files.publish_csv(warehouse.root, name, transform()),
    )
    folder = warehouse.root.path(name)
    log.info("kept %d of %d rows in %s", counts.rows_after, counts.rows_before, folder)
    return IngestResult(folder, output_df, counts.rows_before, counts.rows_after)
