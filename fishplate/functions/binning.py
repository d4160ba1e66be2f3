"""Equal-width and hexagonal binning expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def equal_width_bin(value: Column, low: float, high: float, n_bins: int) -> Column:
    """Return the zero-based bin index of a value in [low, high]. The last bin includes ``high``; null stays null."""
    return F.when(
        value.isNotNull(),
        F.least(F.floor((value - low) * n_bins / (high - low)), F.lit(n_bins - 1)),
    ).cast("int")


def nearest_hexagon(u: Column, v: Column) -> tuple[Column, Column]:
    """Return the centre of the hexagon containing (u, v), doubled so that both coordinates are integers.

    Centres lie on the integer lattice and on the same lattice shifted by 0.5. One unit of v equals sqrt(3)
    units of u, and ties go to the shifted lattice.
    """
    integer_centre = F.rint(u), F.rint(v)
    shifted_centre = F.floor(u) + 0.5, F.floor(v) + 0.5

    def squared_distance(centre: tuple[Column, Column]) -> Column:
        du, dv = u - centre[0], v - centre[1]
        return du * du + 3 * (dv * dv)

    use_integer = squared_distance(integer_centre) < squared_distance(shifted_centre)
    u2, v2 = (
        (2 * F.when(use_integer, a).otherwise(b)).cast("int")
        for a, b in zip(integer_centre, shifted_centre)
    )
    return u2, v2
