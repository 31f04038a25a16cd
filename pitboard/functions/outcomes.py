"""Column expressions for race outcomes: podium, points, retirement and positions gained."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PODIUM_PLACES = 3
POINTS_PLACES = 10
GRID_SLOTS = range(1, 21)

# A status matching this pattern means that the car finished the race.
FINISHED_PATTERN = r"Finished|\+|="


def finished_within(max_position: int) -> Column:
    """Return 1 if ``positionOrder`` is at most ``max_position``, else 0."""
    return F.when(F.col("positionOrder") <= max_position, 1).otherwise(0)


def did_not_finish() -> Column:
    """Return 0 if ``status`` indicates a finish, else 1 (including for an unknown status)."""
    return F.when(F.col("status").rlike(FINISHED_PATTERN), 0).otherwise(1)


def places_gained() -> Column:
    """Return grid position minus finishing position. A pit-lane start counts as position 0."""
    return F.col("grid") - F.col("positionOrder")


def finish_labels() -> dict[str, Column]:
    """Return the label columns derived only from ``grid`` and ``positionOrder``."""
    return {
        "top3": finished_within(PODIUM_PLACES),
        "top10": finished_within(POINTS_PLACES),
        "pos_gain_loss": places_gained(),
    }


def expected_position(predicted: Column) -> Column:
    """Clamp a predicted position to the grid range and round half to even, preserving nulls."""
    first, last = GRID_SLOTS[0], GRID_SLOTS[-1]
    clamped = (
        F.when(predicted < first, first)
        .when(predicted > last, last)
        .otherwise(predicted)
    )
    return F.rint(clamped).cast("int")
