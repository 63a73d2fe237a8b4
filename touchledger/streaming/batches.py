"""Run streaming jobs with exactly-once table updates for each micro-batch."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from touchledger.runtime import create_empty_df, get_checkpoint_dir
from touchledger.sources.warehouse import NamespaceSnapshot, Warehouse


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that maintains the ``result`` table in its own namespace, ``name``.

    ``absorb`` applies one micro-batch to the tables. ``prepare`` transforms the stream beforehand,
    so that its filters and projections are pushed down to the file scan.
    """

    name: str
    result: str
    absorb: Callable[[NamespaceSnapshot, DataFrame], None]
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df

    def start(
        self, warehouse: Warehouse, df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query.

        Trigger at the given ``interval``, or process all available data and stop if it is None.
        """
        namespace = warehouse.namespace(self.name)
        get_checkpoint_dir(warehouse.spark)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # Spark may replay the last batch after a restart. Committing the batch ID with the
            # tables makes the write idempotent.
            with namespace.change() as tables:
                if batch_id > tables.notes.get("batch_id", -1):
                    self.absorb(tables, batch)
                    tables.notes["batch_id"] = batch_id

        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        return (
            self.prepare(df)
            .writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", f"{namespace.location}/_progress")
            .trigger(**trigger)
            .start()
        )

    def run(
        self, warehouse: Warehouse, df: DataFrame, interval: str | None = None
    ) -> DataFrame:
        """Start the query, wait for it to terminate, and return the result table."""
        self.start(warehouse, df, interval).awaitTermination()
        with warehouse.namespace(self.name).change() as tables:
            if self.result not in tables:
                empty_df = create_empty_df(warehouse.spark, df.schema)
                self.absorb(tables, self.prepare(empty_df))
        return tables.read(self.result)
