"""Tracks, encounters and traffic against plain definitions over small made-up reports."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from tidewater.operators.tracks import implausible_moves, regular_tracks, vessel_trips
from tidewater.operators.traffic import traffic_density

HOUR = 3_600_000
SCHEMA = "vessel_id string, timestamp long, lon double, lat double, speed double, year int, month int, extra string"


def metres(a, b) -> float:
    lon_a, lat_a, lon_b, lat_b = map(math.radians, (a[2], a[3], b[2], b[3]))
    part = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(part)))


def reports(places, seed=1, n=600):
    """Reports scattered closely around places, many of them near full hours."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        lon, lat = rng.choice(places)
        lon, lat = lon + rng.uniform(-0.05, 0.05), min(90.0, max(-90.0, lat + rng.uniform(-0.03, 0.03)))
        lon = lon - 360 if lon > 180 else lon
        time = rng.randint(-3, 9) * HOUR + rng.randint(-900_000, 900_000)
        vessel = "busy" if rng.random() < 0.4 else rng.choice("aAbc ")
        speed = rng.choice([None, 0.0, 1.0, 7.5, float("nan")])
        rows.append((vessel, time, lon, lat, speed, rng.choice([None, 2018]), rng.choice([1, 2]), "x"))
    return rows + rows[:20]  # repeated rows


@pytest.fixture(scope="module")
def scattered():
    return reports([(23.6, 37.9), (180.0, 0.0), (12.0, 90.0), (0.0, -60.0)])


def by_vessel(rows):
    tracks = defaultdict(list)
    for row in rows:
        tracks[row[0]].append(row)
    return {vessel: sorted(own, key=lambda r: r[1:4]) for vessel, own in tracks.items()}


def greatest(speeds):
    known = [s for s in speeds if s is not None]
    return max(known, key=lambda s: (math.isnan(s), s)) if known else None


@pytest.mark.parametrize("part_ms", [HOUR, 600_000, 50 * HOUR])
def test_trips_do_not_depend_on_how_tracks_are_cut(spark, scattered, part_ms):
    gap = 600_000
    expected = []
    for vessel, own in by_vessel(scattered).items():
        trip = [own[0]]
        for before, row in zip(own, own[1:] + [None]):
            if row is None or row[1] - before[1] > gap:
                km = sum(metres(a, b) for a, b in zip(trip, trip[1:])) / 1000
                expected.append((vessel, trip[0][1], trip[-1][1], len(trip), km, greatest([r[4] for r in trip])))
                trip = []
            trip.append(row)
    found = sorted(map(tuple, vessel_trips(spark.createDataFrame(scattered, SCHEMA), gap, part_ms).collect()))
    assert sum(r[3] for r in found) == len(scattered)
    for a, b in zip(found, sorted(expected), strict=True):
        assert a[:4] == b[:4] and a[4] == pytest.approx(b[4], abs=1e-6) and str(a[5]) == str(b[5])


def test_implausible_moves_compare_each_report_with_the_one_before(spark, scattered):
    expected = []
    for vessel, own in by_vessel(scattered).items():
        for a, b in zip(own, own[1:]):
            if a[2:4] != b[2:4]:
                knots = metres(a, b) / 1852 / ((b[1] - a[1]) / HOUR) if b[1] > a[1] else None
                if knots is None or knots > 15:
                    expected.append((vessel, *a[1:4], *b[1:4]))
    found = implausible_moves(spark.createDataFrame(scattered, SCHEMA)).collect()
    assert sorted(tuple(r)[:7] for r in found) == sorted(expected)


def test_density_counts_every_report_once(spark, scattered):
    expected = defaultdict(list)
    for row in scattered:
        expected[row[5], row[6], math.floor(row[2] * 64), math.floor(row[3] * 64)].append(row)
    found = {tuple(r)[:4]: tuple(r)[4:] for r in traffic_density(spark.createDataFrame(scattered, SCHEMA)).collect()}
    assert found == {
        cell: (len(own), len({r[0] for r in own}), sum(r[4] is not None and r[4] <= 1 for r in own))
        for cell, own in expected.items()
    }


def test_regular_tracks_interpolate_only_short_silences(spark):
    minute = 60_000
    rows = [
        ("a", 5 * minute, 179.9, 10.0),
        ("a", 25 * minute, -179.9, 20.0),  # the shorter way crosses the date line
        ("a", 30 * minute, 1.0, 1.0),
        ("a", 30 * minute, 2.0, -1.0),  # the greatest longitude counts
        ("a", 200 * minute, 3.0, 3.0),  # after a long silence, on an instant
        ("b", -15 * minute, 0.0, 0.0),
        ("b", 5 * minute, 20.0, 2.0),
        ("c", 7 * minute, 0.0, 0.0),
    ]
    clean = spark.createDataFrame(rows, "vessel_id string, timestamp long, lon double, lat double")
    found = {(r.vessel_id, r.instant // minute): (round(r.lon, 6), round(r.lat, 6), r.reported) for r in
             regular_tracks(clean, 10 * minute, 60 * minute).collect()}
    assert found == {
        ("a", 10): (179.95, 12.5, False),
        ("a", 20): (-179.95, 17.5, False),
        ("a", 30): (2.0, -1.0, True),
        ("a", 200): (3.0, 3.0, True),
        ("b", -10): (5.0, 0.5, False),
        ("b", 0): (15.0, 1.5, False),
    }
