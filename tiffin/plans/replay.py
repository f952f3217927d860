"""Replay landed history as two runs, so that a query exercises both the initial and the incremental load of a job."""

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import SparkSession

from tiffin.entities.current import Landed
from tiffin.jobs.registry import Run
from tiffin.jobs.runner import run_jobs
from tiffin.sources.landed import Sources
from tiffin.warehouse.cursors import Cursor
from tiffin.warehouse.store import Warehouse

# Default `cutoff` for the queries. The first run reads data landed before this date, and the second reads all data.
# It is also the accounting close date and the start of the models' prediction period.
CUTOFF = date(2024, 3, 1)


def read_landed(
    spark: SparkSession, source_dir: str, as_of: date | None = None
) -> Landed:
    """Return the entity state of the landed tables in `source_dir`, either current or at the start of day `as_of`."""
    return Landed(Sources(spark, source_dir, as_of))


def run_load_twice(
    sources: Sources, cutoff: date, load: Callable[[Warehouse, Sources], object]
) -> Warehouse:
    """Call `load` twice on a new warehouse: run 1 on the data as of `cutoff`, then run 2 on all data."""
    warehouse = Warehouse.scratch(sources.spark)
    load(warehouse.for_run(1), sources.as_of(cutoff))
    load(warehouse.for_run(2), sources)
    return warehouse


def run_jobs_twice(
    sources: Sources,
    cutoff: date,
    jobs: Iterable[str],
    staged: bool = False,
    from_zero: Cursor | None = None,
    **options,
) -> Warehouse:
    """Run the named jobs with `run_load_twice`, reading the landed tables directly by default.

    `options` are passed to `Run`. If given, the `from_zero` cursor is initialized so its job starts at id 0.
    """
    job_names = list(jobs)

    def load(warehouse: Warehouse, run_sources: Sources) -> None:
        if from_zero:
            warehouse.transact(from_zero.save, -1)
        run_jobs(warehouse, Run(run_sources, staged=staged, **options), job_names)

    return run_load_twice(sources, cutoff, load)
