"""Run named jobs against a warehouse."""

import logging
import time
from collections.abc import Iterable
from concurrent.futures import Future
from functools import partial

from tiffin.jobs.registry import (
    BATCHED_JOBS,
    JOB_DEPENDENCIES,
    JOB_GROUPS,
    JOBS,
    Job,
    Run,
)
from tiffin.session import run_concurrently
from tiffin.sources.landed import Sources
from tiffin.warehouse import catalog
from tiffin.warehouse.store import Transaction, Warehouse

logger = logging.getLogger(__name__)


def create_tables(tx: Transaction) -> list[str]:
    """Create the missing staging, detail, mart and operations tables, and return their names."""
    return tx.create(*catalog.LAYER_TABLES, *catalog.OPS_TABLES)


def run_jobs(
    warehouse: Warehouse, run: Run, names: Iterable[str] = tuple(JOB_GROUPS)
) -> dict[str, int]:
    """Run the named jobs and job groups, each as soon as its dependencies finish, and return their row counts.

    Each job, and each batch within a job, commits independently. A failure stops only downstream jobs, and a rerun
    resumes from the saved cursors.
    """
    selected_jobs = {job for name in names for job in JOB_GROUPS.get(name, [name])}
    if unknown := selected_jobs.difference(JOBS):
        raise ValueError(f"unknown jobs: {sorted(unknown)}")
    warehouse = warehouse.for_run(warehouse.run or warehouse.snapshot().version + 1)
    warehouse.transact(create_tables)
    futures = {name: Future() for name in JOBS if name in selected_jobs}

    def run_when_ready(name: str) -> int:
        try:
            for upstream in _get_upstream_jobs(name) & selected_jobs:
                futures[upstream].result()
            futures[name].set_result(_run_job(warehouse, run, JOBS[name]))
        except BaseException as error:
            futures[name].set_exception(error)
        return futures[name].result()

    return dict(
        zip(
            futures,
            run_concurrently(
                warehouse.spark, *(partial(run_when_ready, name) for name in futures)
            ),
        )
    )


def rebuild(warehouse: Warehouse, sources: Sources) -> None:
    """Populate an empty warehouse's detail layer and marts in one run, directly from the landed tables."""
    run_jobs(warehouse, Run(sources, staged=False), ["core", "courier_layer", "marts"])


def _get_upstream_jobs(name: str) -> set[str]:
    return {
        upstream
        for parent in JOB_DEPENDENCIES.get(name, ())
        for upstream in (parent, *_get_upstream_jobs(parent))
    }


def _run_job(warehouse: Warehouse, run: Run, job: Job) -> int:
    start_time = time.monotonic()
    try:
        total_rows = batch_rows = warehouse.transact(job.load, run)
        while batch_rows and run.batch_rows and job.name in BATCHED_JOBS:
            batch_rows = warehouse.transact(job.load, run)
            total_rows += batch_rows
    except Exception as error:
        error.add_note(f"in the job {job.name} of run {warehouse.run}")
        raise
    logger.info(
        "run %d, %s: %d rows in %.1f s",
        warehouse.run,
        job.name,
        total_rows,
        time.monotonic() - start_time,
    )
    return total_rows
