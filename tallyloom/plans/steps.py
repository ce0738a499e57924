"""Resumable jobs composed of independent steps."""

import logging
from collections.abc import Callable, Mapping, Sequence

from tallyloom.concurrency import map_concurrently
from tallyloom.sources.warehouse import StagedLoad, Warehouse

log = logging.getLogger(__name__)

Step = Callable[[], Sequence[StagedLoad]]


def run_pending_steps(
    warehouse: Warehouse, run_id: str, steps: Mapping[str, Step]
) -> list[str]:
    """Run the ``steps`` not yet completed for ``run_id`` and return their names.

    Each step stages loads, which are published together with a completion marker for the run. Restarting with the
    same ``run_id`` therefore resumes an interrupted run, while a new ``run_id`` reruns every step.
    """

    def run_step(name: str) -> None:
        warehouse.publish(*steps[name](), marks={f"step.{name}": run_id})
        log.info("run %s finished %s", run_id, name)

    pending = [name for name in steps if warehouse.mark(f"step.{name}") != run_id]
    map_concurrently(warehouse.spark, run_step, pending)
    return pending
