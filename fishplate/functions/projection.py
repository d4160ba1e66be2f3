"""Map projection, based on Snyder, "Map Projections: A Working Manual" (1987), chapter 15."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LambertConic:
    """Spherical Lambert conformal conic projection. Angles are in degrees, with north and east positive."""

    radius: float
    parallels: tuple[float, float]
    origin_latitude: float
    origin_longitude: float
    origin_x: float = 0.0
    origin_y: float = 0.0

    def project(self, latitude: Column, longitude: Column) -> tuple[Column, Column]:
        """Return the easting and northing, in the same unit as ``radius``."""
        cone_constant = self._cone_constant()
        lat1 = self.parallels[0]
        scale = (
            self.radius
            * math.cos(math.radians(lat1))
            * _conformal_tangent(lat1) ** cone_constant
            / cone_constant
        )
        # Compute both radii with the same expression so that the origin maps exactly to (origin_x, origin_y).
        rho, rho_origin = (
            scale / F.pow(F.tan(math.pi / 4 + F.radians(lat) / 2), cone_constant)
            for lat in (latitude, F.lit(self.origin_latitude))
        )
        delta_longitude = F.pmod(longitude - self.origin_longitude + 180, 360) - 180
        theta = cone_constant * F.radians(delta_longitude)
        return (
            self.origin_x + rho * F.sin(theta),
            self.origin_y + (rho_origin - rho * F.cos(theta)),
        )

    def _cone_constant(self) -> float:
        lat1, lat2 = self.parallels
        if lat1 == lat2:
            return math.sin(math.radians(lat1))
        cos_ratio = math.cos(math.radians(lat1)) / math.cos(math.radians(lat2))
        return math.log(cos_ratio) / math.log(
            _conformal_tangent(lat2) / _conformal_tangent(lat1)
        )


def _conformal_tangent(latitude: float) -> float:
    return math.tan(math.pi / 4 + math.radians(latitude) / 2)
