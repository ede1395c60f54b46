"""Shot distance zones and the shot profiles based on them."""

from typing import NamedTuple

from hoopmart.functions.labels import case_when


class Zone(NamedTuple):
    shot_distance_zone: str
    min_distance_ft: int
    max_distance_ft: int
    zone_order: int
    zone_group: str
    zone_category: str
    shot_class: str


ZONE_SCHEMA = """
    shot_distance_zone string, min_distance_ft int, max_distance_ft int, zone_order int,
    zone_group string, zone_category string, shot_class string"""

# Field goal zones ordered by distance from the basket, followed by the free throw zone.
FIELD_GOAL_ZONES = (
    Zone("At Rim (0-3 ft)", 0, 3, 1, "Paint", "Interior", "Field Goal"),
    Zone("Short Range (4-10 ft)", 4, 10, 2, "Paint", "Interior", "Field Goal"),
    Zone("Mid Range (11-16 ft)", 11, 16, 3, "Mid Range", "Mid Range", "Field Goal"),
    Zone(
        "Long Mid Range (17-23 ft)", 17, 23, 4, "Mid Range", "Mid Range", "Field Goal"
    ),
    Zone("Three Point (24-27 ft)", 24, 27, 5, "Perimeter", "Three Point", "Field Goal"),
    Zone("Deep Three (28+ ft)", 28, 50, 6, "Perimeter", "Three Point", "Field Goal"),
)
FREE_THROW_ZONE = Zone(
    "Free Throw (15 ft)", 15, 15, 7, "Free Throw", "Free Throw", "Free Throw"
)
ZONES = (*FIELD_GOAL_ZONES, FREE_THROW_ZONE)

# SQL predicates on shot chart rows, used to compute shot distributions.
AT_RIM = "distance_ft <= 3"
MID_RANGE = "distance_ft BETWEEN 11 AND 23"


def classify_shot_zone(distance: str) -> str:
    """Build a CASE expression for a field goal's zone. The first and last zones are open-ended."""
    *inner_zones, outer_zone = FIELD_GOAL_ZONES
    rules = {
        zone.shot_distance_zone: f"{distance} <= {zone.max_distance_ft}"
        for zone in inner_zones
    }
    return case_when(rules, outer_zone.shot_distance_zone)


def classify_shot_profile(three_rate: str, rim_rate: str, mid_rate: str) -> str:
    """Build a CASE expression for the shot profile from three-point, rim and mid-range rates."""
    rules = {
        "Perimeter Heavy": f"{three_rate} >= 0.5",
        "Rim Attacker": f"{rim_rate} >= 0.5",
        "Mid Range Heavy": f"{mid_rate} >= 0.4",
        "Modern (Rim & Three)": f"{three_rate} >= 0.35 AND {rim_rate} >= 0.3",
    }
    return case_when(rules, "Balanced")
