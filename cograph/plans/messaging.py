"""Iterative message passing along arcs, with hub vertices salted across tasks."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.plans.scratch import (
    drop_scratch_tables,
    materialize,
    materialize_bucketed,
    row_count,
)
from cograph.plans.shapes import max_parallelism, task_count, union_all
from cograph.settings import HOT_GROUP_ROWS, MAX_TASK_EDGES

_STEPS_PER_CHECKPOINT = 5


class Fanout:
    """Arcs (``id, neighbor`` plus any payload columns) prepared for repeated joins on ``id``.

    A vertex with more than one task's share of the arcs is a hub. Its arcs are salted by neighbour hash and
    its state is replicated to each salt value. There cannot be more hubs than tasks, which bounds the broadcast.
    Arcs too large for one task are stored in a bucketed table, so each join shuffles only the state.
    """

    def __init__(self, arcs: DataFrame):
        spark = arcs.sparkSession
        self.arcs = materialize(arcs)
        hub_threshold = max(
            HOT_GROUP_ROWS.of(spark), row_count(self.arcs) // max_parallelism(spark)
        )
        hubs = self.arcs.groupBy("id").count().filter(F.col("count") > hub_threshold)
        self._hubs = materialize(
            hubs.selectExpr("id", f"ceil(count / {hub_threshold}) AS _lanes")
        )

    def send(self, state: DataFrame) -> DataFrame:
        """Join each row of ``state`` to every outgoing arc of its ``id``."""
        if not row_count(self._hubs):
            return state.join(self._placed_arcs, "id")
        replicated_state = self._in_lanes(
            state, "explode(sequence(0, coalesce(_lanes, 1) - 1))"
        )
        return replicated_state.join(self._placed_arcs, ["id", "_lane"]).drop("_lane")

    @cached_property
    def _placed_arcs(self) -> DataFrame:
        spark = self.arcs.sparkSession
        arcs = self.arcs
        join_keys = ["id"]
        if row_count(self._hubs):
            arcs = self._in_lanes(arcs, "pmod(xxhash64(neighbor), coalesce(_lanes, 1))")
            join_keys = ["id", "_lane"]
        num_arcs = row_count(self.arcs)
        return (
            materialize_bucketed(arcs, task_count(spark, num_arcs), *join_keys)
            if num_arcs > MAX_TASK_EDGES.of(spark)
            else arcs
        )

    def _in_lanes(self, df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            df.join(F.broadcast(self._hubs), "id", "left")
            .withColumn("_lane", F.expr(salt_expr))
            .drop("_lanes")
        )


def repeat(
    step: Callable[[DataFrame], DataFrame], state: DataFrame, num_iterations: int
) -> DataFrame:
    """Apply ``step`` to ``state`` a fixed number of times. ``step`` should read its input only once.

    Lineage is truncated every few iterations. Iterations between checkpoints share one plan and one shuffle of the arcs.
    """
    checkpoint = None
    for iteration in range(1, num_iterations + 1):
        state = step(state)
        if iteration % _STEPS_PER_CHECKPOINT == 0 and iteration < num_iterations:
            state = materialize(state)
            if checkpoint is not None:
                drop_scratch_tables(checkpoint)
            checkpoint = state
    return state


def iterate_with_history(
    step: Callable[[DataFrame], DataFrame], state: DataFrame, num_iterations: int
) -> DataFrame:
    """Like :func:`repeat`, but return the rows of every state, numbered from 0 in a ``step`` column."""
    checkpoints, pending_states = [], []
    for iteration in range(num_iterations + 1):
        # The next join infers this filter anyway. Adding it here gives both consumers the same plan, which runs once.
        state = (step(state) if iteration else state).filter("id IS NOT NULL")
        pending_states.append(state.withColumn("step", F.lit(iteration)))
        if iteration == num_iterations or (
            iteration and iteration % _STEPS_PER_CHECKPOINT == 0
        ):
            checkpoints.append(materialize(union_all(pending_states)))
            state = checkpoints[-1].filter(F.col("step") == iteration).drop("step")
            pending_states = []
    return union_all(checkpoints)
