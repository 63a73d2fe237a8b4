"""Distributed solver for absorbing Markov chains defined by transition counts.

States are ranked by traffic and partitioned into blocks. In each iteration, one task per block
solves its internal transitions exactly, using the other blocks' values from the previous iteration
(block Jacobi). Walks spend most of their time in the highest-traffic states, which share a block,
so few iterations are needed. Iteration stops when the absorption probabilities converge.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, when

from touchledger.functions.metrics import credit_sum
from touchledger.operators.joins import lookup_hint, union_by_name
from touchledger.operators.numbering import with_row_index
from touchledger.runtime import checkpoint, run_concurrently

WON, LOST = "won", "lost"
# Each task holds a square matrix of this dimension. The value does not affect the result.
BLOCK_SIZE = 2048

_TOLERANCE = 1e-10


def compute_conversion_probabilities(
    moves: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Compute each state's probability (``chance``) of absorption in ``WON``.

    The input has columns ``state``, ``target`` and ``moves`` (the transition count).
    """
    values = MarkovChain(
        _collapse_deterministic_paths(moves), block_size
    ).expectations()
    return values.groupBy("state").agg(_conversion_probability().alias("chance"))


def estimate_conversions_through_states(
    moves: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Estimate how many observed conversions (``wins``) pass through each state.

    The number of walks reaching a state is its entry count divided by the expected visits per walk
    that reaches it. This avoids solving the chain again with each state removed.
    """
    chain = MarkovChain(moves, block_size)
    visit_rewards = chain.states.selectExpr("state", "state AS goal", "1D AS value")
    expected_visits = F.sum(when(col("goal") == col("state"), col("value")))
    by_state = chain.expectations(visit_rewards).groupBy("state", "entries")
    return by_state.agg(
        (_conversion_probability() / expected_visits * col("entries")).alias("wins")
    ).drop("entries")


class MarkovChain:
    """An absorbing Markov chain with self-loops removed, as they do not affect the outcome."""

    def __init__(self, moves: DataFrame, block_size: int):
        outgoing = moves.where(col("state") != col("target"))
        entry_counts = outgoing.groupBy("state").agg(F.sum("moves").alias("entries"))
        by_traffic = entry_counts.withColumn("quiet", -col("entries"))
        self.states = with_row_index(by_traffic, ["quiet", "state"], "rank").drop(
            "quiet"
        )
        self._block_size = block_size
        self._steps = checkpoint(
            outgoing.join(self.states, "state")
            .join(
                self.states.selectExpr("state AS target", "rank AS next"),
                "target",
                "left",
            )
            .select(
                "rank", "next", "target", (col("moves") / col("entries")).alias("share")
            )
        )

    def expectations(self, rewards: DataFrame | None = None) -> DataFrame:
        """Compute the expected total reward (``value``) per ``state`` and reachable ``goal``.

        A walk earns 1 for the goal ``WON`` or ``LOST`` when absorbed there, plus the ``rewards``
        of every state it enters.
        """
        absorbing = self._steps.where(col("next").isNull())
        immediate_rewards = absorbing.selectExpr(
            "rank", "target AS goal", "share AS value"
        )
        if rewards is not None:
            immediate_rewards = immediate_rewards.unionByName(
                rewards.join(self.states, "state").select(*immediate_rewards.columns)
            )
        same_block = self._block_of("rank") == self._block_of("next")
        spark = immediate_rewards.sparkSession
        transitions = self._steps.select("rank", "next", "share")
        num_states, immediate_rewards, intra_block, cross_block = run_concurrently(
            spark,
            self.states.count,
            partial(checkpoint, immediate_rewards),
            partial(
                checkpoint,
                _sum_by_keys(transitions.where(same_block), "share", "rank", "next"),
            ),
            partial(checkpoint, transitions.where(~same_block)),
        )
        num_partitions = min(
            math.ceil(num_states / self._block_size),
            spark.sparkContext.defaultParallelism,
        )
        rhs, prev_absorbed = immediate_rewards, -1.0
        while True:
            values = checkpoint(
                self._solve_blocks(intra_block, rhs, max(num_partitions, 1))
            )
            (absorbed,), target_values = run_concurrently(
                spark,
                values.agg(_sum_for_outcome(WON) + _sum_for_outcome(LOST)).first,
                partial(lookup_hint, values.withColumnRenamed("rank", "next")),
            )
            # Absorption probabilities increase monotonically, and their gap to 1 bounds every error.
            # If they plateau before reaching 1, the residual is below double precision.
            if num_states - absorbed < _TOLERANCE or absorbed <= prev_absorbed:
                return values.join(self.states, "rank")
            propagated = cross_block.join(target_values, "next")
            rhs = union_by_name(
                immediate_rewards,
                propagated.selectExpr("rank", "goal", "share * value AS value"),
            )
            prev_absorbed = absorbed

    def _block_of(self, rank_col: str) -> Column:
        return floor(col(rank_col) / self._block_size)

    def _solve_blocks(
        self, intra_block: DataFrame, rhs: DataFrame, num_partitions: int
    ) -> DataFrame:
        """Solve each block's linear system, given its internal transitions and right-hand side."""

        def solve_block(rows: pa.Table) -> pa.Table:
            transitions = rows.filter(rows["goal"].is_null())
            rhs_rows = rows.filter(rows["goal"].is_valid())
            ranks = np.union1d(rows["rank"], transitions["next"])
            goals, goal_codes = np.unique(
                rhs_rows["goal"].to_numpy(), return_inverse=True
            )
            transition_matrix = np.zeros((len(ranks),) * 2)
            rhs_matrix = np.zeros((len(ranks), len(goals)))
            edges = ranks.searchsorted(transitions["rank"]), ranks.searchsorted(
                transitions["next"]
            )
            transition_matrix[edges] = transitions["value"]
            rhs_matrix[ranks.searchsorted(rhs_rows["rank"]), goal_codes] = rhs_rows[
                "value"
            ]
            # Only states with both incoming and outgoing transitions within the block are coupled.
            # Low-traffic blocks have few of them, and the solve is cubic in their number.
            coupled = np.intersect1d(*edges)
            values = rhs_matrix.copy()
            values[coupled] = 0
            system = np.eye(len(coupled)) - transition_matrix[np.ix_(coupled, coupled)]
            values[coupled] = np.linalg.solve(
                system, (rhs_matrix + transition_matrix @ values)[coupled]
            )
            values = rhs_matrix + transition_matrix @ values
            # Mask unreachable goals so that rounding errors cannot give them a value.
            reachable = rhs_matrix > 0
            while (
                expanded := reachable | (transition_matrix @ reachable > 0)
            ).sum() > reachable.sum():
                reachable = expanded
            state_idx, goal_idx = np.nonzero(reachable)
            goal_names = pa.array(goals[goal_idx], pa.string())
            return pa.table(
                {
                    "rank": ranks[state_idx],
                    "goal": goal_names,
                    "value": values[reachable],
                }
            )

        return (
            union_by_name(intra_block, _sum_by_keys(rhs, "value", "rank", "goal"))
            .withColumn("block", self._block_of("rank"))
            # Set the partition count explicitly, or Spark coalesces the small blocks into one task.
            .repartition(num_partitions, "block")
            .groupBy("block")
            .applyInArrow(solve_block, "rank long, goal string, value double")
        )


def _sum_by_keys(df: DataFrame, value_col: str, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum(value_col).alias("value"))


def _sum_for_outcome(outcome: str) -> Column:
    return credit_sum(when(col("goal") == outcome, col("value")))


def _conversion_probability() -> Column:
    win_prob = _sum_for_outcome(WON)
    return when(win_prob > 0, win_prob / (win_prob + _sum_for_outcome(LOST))).otherwise(
        0.0
    )


def _collapse_deterministic_paths(moves: DataFrame) -> DataFrame:
    """Redirect transitions to skip states that have a single successor.

    The solver would advance along such a path by only one state per iteration. Pointer jumping
    halves every path on each pass.
    """
    moves = moves.where(col("state") != col("target")).select(
        "state", "target", "moves"
    )
    out_degrees = moves.groupBy("state").agg(
        count("*").alias("ways"), F.min("target").alias("beyond")
    )
    successors = checkpoint(
        out_degrees.where(col("ways") == 1).select("state", "beyond")
    )
    while True:
        next_hops = successors.toDF("beyond", "further")
        two_hops = checkpoint(successors.join(next_hops, "beyond", "left"))
        successors = two_hops.select(
            "state", coalesce("further", "beyond").alias("beyond")
        )
        if two_hops.where(col("further").isNotNull()).isEmpty():
            redirected = moves.join(
                successors.toDF("target", "beyond"), "target", "left"
            )
            return redirected.select(
                "state", coalesce("beyond", "target").alias("target"), "moves"
            )
