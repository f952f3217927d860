"""Run streaming queries that write to a warehouse."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiffin.warehouse.store import Transaction, Warehouse


def as_landed(rows: DataFrame) -> DataFrame:
    """Pass a source's rows to the sink unchanged (identity transform)."""
    return rows


@dataclass(frozen=True)
class Stream:
    """A streaming job.

    `sources` maps each input landing table to a row-level transform. The transform is part of the streaming plan, so
    predicate pushdown and column pruning apply. `sink(transaction, *rows)` then receives each micro-batch as one
    DataFrame per source. Multiple sources share one query, so their progress is tracked in a single checkpoint.
    """

    name: str
    sources: Mapping[str, Callable[[DataFrame], DataFrame]]
    sink: Callable[..., object]

    def start(
        self,
        warehouse: Warehouse,
        inputs: Mapping[str, DataFrame],
        interval: str | None = None,
    ) -> StreamingQuery:
        """Process the available data in `inputs` and stop, or keep running at a trigger `interval` such as "1 minute".

        The checkpoint is stored in the warehouse folder, so a restart resumes where the previous query stopped.
        """
        tagged_dfs = (
            transform(inputs[source]).select(F.struct("*").alias(source))
            for source, transform in self.sources.items()
        )
        union_df = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            tagged_dfs,
        )

        def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
            # Materialize a multi-source batch so that filtering for each source does not rescan all sources.
            rows = tx.materialize(batch_df).rows if len(self.sources) > 1 else batch_df
            self.sink(
                tx,
                *(
                    rows.where(F.col(source).isNotNull()).select(f"{source}.*")
                    for source in self.sources
                ),
            )

        writer = union_df.writeStream.foreachBatch(
            lambda batch_df, _: warehouse.transact(process_batch, batch_df)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.start(checkpointLocation=f"{warehouse.root}/_streams/{self.name}")

    def run_batches(
        self, warehouse: Warehouse, inputs: Mapping[str, DataFrame], max_batches: int
    ) -> None:
        """Process up to `max_batches` micro-batches and stop. A batch started past the limit is replayed on restart."""
        batches_started = 0

        def limited_sink(tx: Transaction, *rows: DataFrame) -> None:
            nonlocal batches_started
            batches_started += 1
            if batches_started > max_batches:
                raise InterruptedError(
                    f"the stream {self.name} stops after {max_batches} batches, as asked"
                )
            self.sink(tx, *rows)

        try:
            replace(self, sink=limited_sink).start(warehouse, inputs).awaitTermination()
        except StreamingQueryException:
            if batches_started <= max_batches:
                raise
