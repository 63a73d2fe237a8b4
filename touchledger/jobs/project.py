"""Run the end-to-end pipeline, from the two raw exports to the published views."""

import logging

from pyspark.sql import DataFrame

from touchledger.jobs import ingest, load, mart
from touchledger.runtime import run_concurrently
from touchledger.sources.csv_files import read_csv_records
from touchledger.sources.dataset import Dataset
from touchledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def run_project(
    warehouse: Warehouse, campaign_export_df: DataFrame, spend_export_df: DataFrame
) -> dict[str, int]:
    """Ingest, load, build and publish, then return row counts per raw table, mart table and view.

    Each stage overwrites its previous output, so an interrupted pipeline can simply be rerun.
    """
    dataset = Dataset(warehouse.spark, warehouse.root.location)

    def read_ingested_lines(result: ingest.IngestResult) -> DataFrame:
        return read_csv_records(
            dataset.spark, result.folder, result.rows.columns, multiline=True
        )

    event_lines_df, spend_lines_df = run_concurrently(
        dataset.spark,
        lambda: read_ingested_lines(
            ingest.ingest_campaigns(warehouse, campaign_export_df)
        ),
        lambda: read_ingested_lines(ingest.ingest_spend(warehouse, spend_export_df)),
    )
    load_counts_df = load.load_raw_tables(warehouse, event_lines_df, spend_lines_df)
    mart.MartBuild(warehouse, dataset).run()
    mart.publish_views(warehouse)
    counts_df = load_counts_df.select("table_name", "rows_loaded").union(
        mart.count_output_rows(warehouse)
    )
    counts = dict(counts_df.collect())
    log.info("row counts: %s", counts)
    return counts
