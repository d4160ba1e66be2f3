"""Railroad domain constants: labels, regions, feature sets, outlier bounds and the map projection."""

from fishplate.functions.projection import LambertConic
from fishplate.ml.features import Features

RAIL_LABEL = "defect_type"
RAIL_REGION_KEYS = ("division", "sub_division")
GEOMETRY_LABEL = "exception_type"
GEOMETRY_REGION_KEYS = ("division", "subdivision")

# Each dataset's key values for the busiest subdivision, which is highlighted in reports.
RAIL_FOCUS_REGION = {"division": "AP", "sub_division": "BIG SANDY"}
GEOMETRY_FOCUS_REGION = {"division": "APPALACHIAN", "subdivision": "BIG SANDY"}
# Maps the full division names in geometry records to the codes in rail records.
DIVISION_CODES = {"APPALACHIAN": "AP"}
# The most common rail defect type, used for the score histograms.
FOCUS_TYPE = "TDD"

# Rail defect types by superclass: transverse, bolt and weld. The other nine types have no superclass.
FAMILIES = {
    "T": ("TD", "TDC", "TDD", "TDT"),
    "B": ("BB", "BHB", "BRO"),
    "W": ("HW", "HWJ", "OAW", "SW"),
}
FAMILY_TYPES = tuple(
    defect_type for defect_types in FAMILIES.values() for defect_type in defect_types
)

# Exclusive upper bounds. Larger sizes are placeholders, and greater ages come from two-digit years.
MODEL_BOUNDS = {"size": 1000, "age": 100}
CHART_BOUNDS = {"size": 700, "age": 100}
# Minimum number of usable records needed to train on a subdivision.
MIN_TRAINING_GROUP_SIZE = 700
# Maximum chi-squared distance (inclusive) at which subdivisions are merged.
MERGE_THRESHOLD = 0.2
# Maximum depth for interpretable trees and for trees trained on a few categorical features.
SHALLOW_DEPTH = 5

SIX_FEATURES = Features(
    numeric=("size", "weight", "mgt", "age"), categorical=("track_type", "curve_tang")
)
FOUR_FEATURES = Features(numeric=("size", "weight", "mgt", "age"))
THREE_FEATURES = Features(numeric=("size", "mgt", "age"))
JOINT_WELD_FEATURES = Features(numeric=("size", "mgt"), categorical=("joint_weld",))
GEOMETRY_FEATURES = Features(categorical=("curve", "event", "frieght_mph_q", "track"))

# Projection for a 12,000 by 9,000 km map of North America, with coordinates in metres from the south-west corner.
MAP_PROJECTION = LambertConic(
    radius=6_370_997,
    parallels=(25, 55),
    origin_latitude=40,
    origin_longitude=-80,
    origin_x=6_000_000,
    origin_y=4_500_000,
)


def get_model_bounds(features: Features) -> dict[str, float]:
    """Return the upper bounds that apply to the numeric columns of a feature set."""
    return {
        name: bound for name, bound in MODEL_BOUNDS.items() if name in features.numeric
    }
