"""Mean and exponentially weighted moving average (EWMA) rates, computed without recursion.

Time is divided into 5-second slots. With ``n`` marks in a slot and ``d = exp(-5 / tau)``, a moving
rate starts at ``n / 5`` and then follows ``r = d * r + (1 - d) * n / 5`` (Roberts, 1959). This
unrolls into a sum in which each slot's contribution decays with age, so empty slots need no
computation and window sums replace the loop.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricframes.functions.times import SECOND, floor_div
from metricframes.functions.values import zero_below
from metricframes.model import MOVING_RATES

SLOT_SECONDS = 5
SLOT = SLOT_SECONDS * SECOND

# Rates with an absolute value below this threshold are reported as 0.
NEGLIGIBLE_RATE = 1e-12

# Sums are rescaled every ten hours so that exp() cannot overflow. Marks more than one full
# block old have decayed by a factor of exp(-40) or smaller, below the precision of a double.
BLOCK_SLOTS = 7_200


def decay_factor(rate: str, slots: str) -> Column:
    """Return the fraction of a moving rate that remains after ``slots``, a SQL expression."""
    return F.expr(f"exp(-({slots}) * {SLOT_SECONDS} / {MOVING_RATES[rate]})")


def rate_per_mark(rate: str) -> float:
    """Return one mark's contribution to a moving rate in any slot but the first of its series."""
    return -math.expm1(-SLOT_SECONDS / MOVING_RATES[rate]) / SLOT_SECONDS


def folded_marks(rate: str) -> str:
    """Return the column name for marks aggregated over several slots and decayed to the row's slot."""
    return rate.replace("_rate", "_marks")


def _rate_contribution(rate: str, marks: str) -> Column:
    return F.expr(
        f"{marks} * if(slot = first_slot, 1 / {SLOT_SECONDS}, {rate_per_mark(rate)!r}D)"
    )


def with_rate_history(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the state needed to compute a series' rates at any time from each row onward.

    ``cells`` has ``slot``, ``marks``, the ``block`` of the slot and the series' ``first_slot``,
    in one or more rows per slot. Each row gets ``slot_marks``, the total marks in its slot, and
    the three moving rates as of the start of its slot.
    """
    slot_window = Window.partitionBy(*keys, "block").orderBy("slot")
    preceding_slots = slot_window.rangeBetween(Window.unboundedPreceding, -1)
    previous_block = Window.partitionBy(*keys).orderBy("block").rangeBetween(-1, -1)
    offset = f"slot - block * {BLOCK_SLOTS}"

    def rate_at_slot_start(rate: str) -> Column:
        current_block_sum = F.zeroifnull(F.sum(rate).over(preceding_slots))
        previous_block_sum = F.zeroifnull(
            F.sum(rate).over(previous_block)
        ) * decay_factor(rate, str(BLOCK_SLOTS))
        return (current_block_sum + previous_block_sum) * decay_factor(
            rate, f"{offset} - 1"
        )

    def resolve_marks_column(rate: str) -> str:
        return folded_marks(rate) if folded_marks(rate) in cells.columns else "marks"

    return cells.withColumns(
        {
            rate: _rate_contribution(rate, resolve_marks_column(rate))
            / decay_factor(rate, offset)
            for rate in MOVING_RATES
        }
    ).withColumns(
        {"slot_marks": F.sum("marks").over(slot_window.rangeBetween(0, 0))}
        | {rate: rate_at_slot_start(rate) for rate in MOVING_RATES}
    )


def rates_at_report(reports: DataFrame) -> DataFrame:
    """Compute the four per-second rates at time ``at`` from the latest state before each report.

    A report uses the moving rates of the last completed slot.
    """

    def compute_moving_rate(rate: str) -> Column:
        rate_at_slot_end = F.col(rate) * decay_factor(rate, "1") + _rate_contribution(
            rate, "slot_marks"
        )
        decayed_rate = rate_at_slot_end * decay_factor(rate, "open_slot - slot - 1")
        return F.when(F.expr("open_slot > slot"), decayed_rate).otherwise(F.col(rate))

    mean_rate = F.expr(f"count / (greatest(at - first_slot * {SLOT}, 1) / {SECOND})")
    return (
        reports.withColumn("open_slot", floor_div(F.col("at"), SLOT))
        .withColumns({rate: compute_moving_rate(rate) for rate in MOVING_RATES})
        .withColumns(
            {"mean_rate": F.when(F.isnotnull("slot_marks"), mean_rate)}
            | {rate: zero_below(F.col(rate), NEGLIGIBLE_RATE) for rate in MOVING_RATES}
        )
    )
