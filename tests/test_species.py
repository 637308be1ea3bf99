"""Reports on species against plain-Python versions over whole tables, and worked examples."""

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from gridbias.operators import species
from gridbias.plans import from_files
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def staged(request, spark):
    base = os.path.join(data_root(), request.param)
    return base, from_files.build_staging(spark, base).collect()


def test_reporting_rates(spark, staged):
    base, rows = staged
    visits, recorded = defaultdict(set), defaultdict(set)
    for r in rows:
        if r.grid_cell is not None and r.day is not None and r.recorded_by != "anonymous":
            visit = (r.recorded_by, r.grid_cell, r.year, r.month, r.day)
            visits[r.grid_cell].add(visit)
            if r.occurrence_status == "PRESENT":
                recorded[r.species].add(visit)
    want = {}
    for name, own in recorded.items():
        all_visits = set().union(*(visits[c] for c in {v[1] for v in own}))
        by_year, found = Counter(v[2] for v in all_visits), Counter(v[2] for v in own)
        want |= {(name, y): (n, found[y], found[y] / n) for y, n in by_year.items()}
    got = from_files.species_reporting_rates(spark, base).collect()
    assert {(r.species, r.year): tuple(r)[2:] for r in got} == want and len(got) == len(want) > 0


def test_likely_missing_species(spark, staged):
    base, rows = staged
    total, present = Counter(), defaultdict(Counter)
    for r in rows:
        if r.lat_bin is not None and r.lon_bin is not None and -90 <= r.lat_bin <= 85 and -180 <= r.lon_bin <= 175:
            total[r.lat_bin, r.lon_bin] += 1
            if r.occurrence_status == "PRESENT":
                present[r.lat_bin, r.lon_bin][r.species] += 1
    want = {}
    for lat in range(-90, 90, 5):
        for lon in range(-180, 180, 5):
            near = [present.get((lat + a, (lon + b + 180) % 360 - 180), {}) for a in (-5, 0, 5) for b in (-5, 0, 5) if a or b]
            for name in set().union(*near) - set(present.get((lat, lon), {})):
                numbers = [n[name] for n in near if name in n]
                want[f"{lat}_{lon}", name] = (len(numbers), sum(numbers), total[lat, lon])
    got = from_files.likely_missing_species(spark, base).collect()
    assert {(r.grid_cell, r.species): tuple(r)[2:] for r in got} == want and len(got) == len(want) > 0


def area(points: set) -> float:
    """Area by walking around the points from corner to corner."""
    if len(points) < 3:
        return 0.0
    start = here = min(points)
    total = 0.0
    while True:
        best = next(p for p in points if p != here)
        for p in points:
            turn = (best[0] - here[0]) * (p[1] - here[1]) - (best[1] - here[1]) * (p[0] - here[0])
            if turn < 0 or turn == 0 and math.dist(here, p) > math.dist(here, best):
                best = p
        total += (here[0] - start[0]) * (best[1] - start[1]) - (best[0] - start[0]) * (here[1] - start[1])
        here = best
        if here == start:
            return abs(total) / 2


def test_range_sizes(spark, staged):
    base, rows = staged
    places, number = defaultdict(set), Counter()
    for r in rows:
        if r.occurrence_status == "PRESENT" and -90 <= r.latitude <= 90 and -180 <= r.longitude <= 180:
            places[r.species].add((6371 * math.radians(r.longitude), 6371 * math.sin(math.radians(r.latitude))))
            number[r.species] += 1
    got = {r.species: r for r in from_files.species_range_size(spark, base).collect()}
    assert got.keys() == places.keys()
    for name, r in got.items():
        assert r.observations == number[name]
        assert r.occupied_km2 == 4.0 * len({(x // 2, y // 2) for x, y in places[name]})
        assert r.extent_km2 == pytest.approx(area(places[name]), rel=1e-9, abs=1e-3)


def test_range_of_three_far_places_and_of_a_line(spark):
    rows = [("octant", 0.0, 0.0), ("octant", 0.0, 90.0), ("octant", 90.0, 0.0), ("octant", 0.0, 90.0), ("beyond", 95.0, 0.0)]
    rows += [("line", 12.3, -180 + 7.7 * i) for i in range(40)] + [("point", 1.0, 2.0)] * 5
    stg = spark.createDataFrame([(*r, "PRESENT") for r in rows] + [("absent", 1.0, 1.0, "ABSENT"), ("absent", 1.0, 1.0, None)],
                                "species string, latitude double, longitude double, occurrence_status string")
    got = {r.species: (r.observations, round(r.extent_km2), r.occupied_km2) for r in species.range_size(stg).collect()}
    assert got == {"octant": (4, 31_879_029, 12.0), "line": (40, 0, 160.0), "point": (5, 0, 4.0)}


def test_hull_holds_all_points():
    draw = random.Random(3)
    for n in (1, 2, 3, 10, 500):
        points = np.array([(draw.randint(-9, 9), draw.randint(-9, 9)) for _ in range(n)], float)
        corners = species.hull(points)
        after = np.roll(corners, -1, axis=0)
        assert {tuple(c) for c in corners} <= {tuple(p) for p in points}
        if len(corners) > 2:
            for p in points:
                side = (after[:, 0] - corners[:, 0]) * (p[1] - corners[:, 1]) - (after[:, 1] - corners[:, 1]) * (p[0] - corners[:, 0])
                assert (side >= 0).all()


def test_no_observations(spark):
    stg = from_files.build_staging(spark, os.path.join(data_root(), "sf0.001")).where("false")
    for report in (species.reporting_rates, species.likely_missing, species.range_size):
        assert report(stg).count() == 0
