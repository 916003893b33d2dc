"""Process a micro-batch of any size in bounded steps, ordered by ``seq``.

Source files are unordered, so an order-dependent job has to read all available files at once. It
then range-partitions their rows by ``seq`` and processes each range (a step) as its own batch.
Range boundaries and completed steps are checkpointed, so a restart resumes at the failed step.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    expr,
    input_file_name,
    least,
    lit,
    percentile_approx,
    when,
)

from gatepulse import files, schemas
from gatepulse.operators.skew import SLICE_COLUMN, SlicePlan
from gatepulse.sinks.tables import AppendTable
from gatepulse.sources.feeds import Feed
from gatepulse.workspace import new_temp_path

# Config key for the target rows per step. The default is STEP_ROWS_PER_CORE for each core.
STEP_ROWS_SETTING = "spark.gatepulse.stepRows"
STEP_ROWS_PER_CORE = 4_000_000
# Config key that makes a job quarantine out-of-order rows and continue instead of failing.
QUARANTINE_OUT_OF_ORDER_SETTING = "spark.gatepulse.setAsideOutOfOrder"

_DEFAULT_LANE = ""


class OutOfOrderInput(RuntimeError):
    """Raised when new rows precede, by ``seq``, rows that were already processed."""


class Quarantine(NamedTuple):
    """A table for the rows that ``pick`` selects. ``pick`` must evaluate each row independently."""

    table: AppendTable
    pick: Callable[[DataFrame], DataFrame]


class _StepPlan(NamedTuple):
    """How a micro-batch is split into steps. Each cut is a step's inclusive upper ``seq`` bound."""

    first_step: int
    cuts: list[int]
    # The seq high-water mark for each lane (input source) of the feed.
    highest: dict[str, int]
    goes_back: bool
    # Whether the quarantined rows of all steps are already written, under the first step's ID.
    is_quarantined: bool = False

    @property
    def next_step(self) -> int:
        return self.first_step + len(self.cuts) + 1


@dataclass(frozen=True)
class StepPlanner:
    """Splits batches into steps, checkpointed at ``path``. Out-of-order rows go to ``set_aside``."""

    spark: SparkSession
    feed: Feed
    in_order: bool
    path: str
    set_aside: str
    quarantine: Quarantine | None = None

    def of(self, batch_df: DataFrame, batch_id: int) -> Iterator[tuple[DataFrame, int]]:
        """Yield the rows and ID of each pending step. Advancing the iterator commits the step."""
        if not self.in_order and not self.feed.arrival:
            self._write_quarantine(batch_df, batch_id)
            yield batch_df, batch_id
            return
        prev_plan = (
            self._recorded(batch_id - 1) if batch_id else _StepPlan(-1, [], {}, False)
        )
        df = self.feed.numbered(batch_df, after=prev_plan.highest.get(_DEFAULT_LANE, 0))
        if not files.exists(self.spark, f"{self.path}/{batch_id}"):
            files.write_json(
                self.spark,
                f"{self.path}/{batch_id}",
                self._plan(batch_df, df, prev_plan),
            )
        plan = self._recorded(batch_id)
        if plan.goes_back:
            is_out_of_order = self._is_behind(prev_plan.highest)
            out_of_order_table = AppendTable(self.spark, self.set_aside, schemas.of(df))
            out_of_order_table.append(df.where(is_out_of_order), batch_id)
            df = df.where(~is_out_of_order)
        for step_df, step in (
            self._ranges(df, plan) if plan.cuts else [(df, plan.first_step)]
        ):
            if not plan.is_quarantined:
                self._write_quarantine(step_df, step)
            yield step_df, step

    def _owes_quarantine(self, step: int) -> bool:
        return self.quarantine is not None and not self.quarantine.table.has_batch(step)

    def _write_quarantine(self, df: DataFrame, step: int) -> None:
        if self.quarantine is not None:
            self.quarantine.table.append(self.quarantine.pick(df), step)

    def _recorded(self, batch_id: int) -> _StepPlan:
        return _StepPlan(*files.read_json(self.spark, f"{self.path}/{batch_id}"))

    def _lane(self) -> Column:
        return col(self.feed.lane) if self.feed.lane else lit(_DEFAULT_LANE)

    def _is_behind(self, max_seqs: Mapping[str, int]) -> Column:
        checks = (
            when(self._lane() == lane, col("seq") <= seq)
            for lane, seq in max_seqs.items()
        )
        return coalesce(*checks, lit(False))

    def _plan(
        self, batch_df: DataFrame, df: DataFrame, prev_plan: _StepPlan
    ) -> _StepPlan:
        conf = batch_df.sparkSession.conf
        max_seqs = dict(prev_plan.highest)
        n_rows, n_steps, has_out_of_order = 0, 1, False
        for lane, count, low, high, n_files in self._extents(batch_df, prev_plan):
            if low <= max_seqs.get(lane, low - 1):
                has_out_of_order = True
                if conf.get(QUARANTINE_OUT_OF_ORDER_SETTING, "false").lower() != "true":
                    raise OutOfOrderInput(
                        f"The input goes back to seq {low} from {max_seqs[lane]}. Restart with "
                        f"{QUARANTINE_OUT_OF_ORDER_SETTING}=true to move such rows to {self.set_aside} and go on."
                    )
            max_seqs[lane] = max(high, max_seqs.get(lane, high))
            n_rows += count
            n_steps = max(n_steps, math.ceil(n_files / (self.feed.files_per_step or 1)))

        default_rows = STEP_ROWS_PER_CORE * self.spark.sparkContext.defaultParallelism
        n_steps = max(
            n_steps,
            math.ceil(n_rows / int(conf.get(STEP_ROWS_SETTING, str(default_rows)))),
        )
        boundaries = []
        if self.in_order and n_steps > 1:
            fractions = expr(
                f"array({', '.join(f'{i / n_steps}D' for i in range(1, n_steps))})"
            )
            quantiles = percentile_approx("seq", fractions, max(10_000, 20 * n_steps))
            boundaries = sorted(set(df.agg(quantiles).first()[0]))
        is_quarantined = not self._owes_quarantine(prev_plan.next_step)
        return _StepPlan(
            prev_plan.next_step, boundaries, max_seqs, has_out_of_order, is_quarantined
        )

    def _extents(self, batch_df: DataFrame, prev_plan: _StepPlan) -> list[tuple]:
        """Return each lane's name, row count, min and max ``seq``, and file count (0 if unused)."""
        if self.feed.arrival:
            last_seq = prev_plan.highest.get(_DEFAULT_LANE, 0)
            count = batch_df.count()
            return [(_DEFAULT_LANE, count, last_seq + 1, last_seq + count, 0)]
        needs_grouping = self.feed.lane or self.feed.files_per_step
        if self._owes_quarantine(prev_plan.next_step) and not needs_grouping:
            return self._extents_while_quarantining(batch_df, prev_plan)
        n_files = count_distinct("_file") if self.feed.files_per_step else lit(0)
        by_lane = batch_df.withColumn("_file", input_file_name()).groupBy(self._lane())
        return by_lane.agg(F.count("*"), F.min("seq"), F.max("seq"), n_files).collect()

    def _extents_while_quarantining(
        self, batch_df: DataFrame, prev_plan: _StepPlan
    ) -> list[tuple]:
        """Write the whole batch's quarantined rows and collect its single lane's stats in one pass."""
        observation = Observation()
        metrics = (
            F.count("*").alias("count"),
            F.min("seq").alias("low"),
            F.max("seq").alias("high"),
        )
        in_order_df = batch_df.observe(observation, *metrics).where(
            ~self._is_behind(prev_plan.highest)
        )
        self._write_quarantine(in_order_df, prev_plan.next_step)
        stats = observation.get
        return (
            [(_DEFAULT_LANE, stats["count"], stats["low"], stats["high"], 0)]
            if stats["count"]
            else []
        )

    def _ranges(
        self, df: DataFrame, plan: _StepPlan
    ) -> Iterator[tuple[DataFrame, int]]:
        """Stage pending rows partitioned by step, then yield each step from its own partition."""
        steps = range(plan.first_step, plan.first_step + len(plan.cuts) + 1)
        finished = set(
            files.list_directory(self.spark, f"{self.path}/finished-{steps[0]}")
        )
        pending_steps = [step for step in steps if str(step) not in finished]
        if not pending_steps:
            return
        sliced_df = SlicePlan(
            (), ("seq",), tuple((0, bound) for bound in plan.cuts)
        ).assign(df)
        assigned_df = sliced_df.withColumn(
            "step", least(SLICE_COLUMN, lit(len(plan.cuts))) + steps[0]
        )
        pending_df = (
            assigned_df.drop(SLICE_COLUMN)
            .where(col("step") >= pending_steps[0])
            .hint("rebalance", "step")
        )
        staging_dir = new_temp_path(self.spark, "steps")
        pending_df.write.partitionBy("step").parquet(staging_dir)

        spark = df.sparkSession
        for step in pending_steps:
            if files.exists(spark, f"{staging_dir}/step={step}"):
                yield spark.read.schema(df.schema).parquet(
                    f"{staging_dir}/step={step}"
                ), step
            else:
                yield schemas.empty(spark, schemas.of(df)), step
            files.write_json(spark, f"{self.path}/finished-{steps[0]}/{step}", True)
