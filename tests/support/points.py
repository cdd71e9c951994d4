"""Synthetic point clouds at locations that are edge cases for spatial grids."""

import math
import random

EDGE_CASE_CENTRES = [(0, 0), (-36, 180), (75, -180), (89.995, 40), (-90, 0)]


def random_positions_near(
    rng: random.Random, centre, count: int, km: float
) -> list[tuple[float, float]]:
    """Generate random positions up to about ``km`` north, south, east or west of ``centre``."""
    points = []
    for _ in range(count):
        lat = max(-90, min(90, centre[0] + rng.uniform(-km, km) / 111))
        lat = (
            lat if abs(lat) < 90 else math.copysign(90 - rng.uniform(0, km) / 111, lat)
        )
        lon = centre[1] + rng.uniform(-km, km) / 111 / math.cos(math.radians(lat))
        points.append((lat, (lon + 180) % 360 - 180))
    return points


def make_edge_case_points(
    seed: int, per_centre: int, km: float
) -> dict[int, tuple[float, float]]:
    """Generate points keyed by ID near the equator, the antimeridian and both poles, including duplicate positions."""
    rng = random.Random(seed)
    points = [
        point
        for centre in EDGE_CASE_CENTRES
        for point in random_positions_near(rng, centre, per_centre, km)
    ]
    points += [points[0]] * 8 + [(90.0, 0.0), (-36.0, 180.0)]
    rng.shuffle(points)
    return dict(enumerate(points))


def point_rows(points: dict) -> list[tuple]:
    return [(point_id, *position) for point_id, position in points.items()]
