"""Tests comparing the zone release pipeline, from raw bytes to the upserted dimension, with a plain Python reference."""

import io
import math
import re
import struct
import zipfile
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.comparing import to_sorted_tuples, run_sql
from tripmart.plans import zone_releases

# Type and byte width of each DBF attribute field in the city's archives, in file order.
FIELDS = [(int, 9), (float, 24), (float, 24), (str, 254), (int, 9), (str, 80)]


def read_features(content: bytes) -> list[tuple[list, list, str | None]]:
    """Return each feature's attributes, rings and coordinate system, locating records through the `.shx` index."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = {name[-3:]: archive.read(name) for name in archive.namelist()}
        dbf_records = io.BytesIO(members["dbf"][33 + 32 * len(FIELDS) :])
    except (zipfile.BadZipFile, KeyError):
        return []
    features = []
    for offset, length in struct.iter_unpack(">ii", members["shx"][100:]):
        record = members["shp"][2 * offset + 8 :][: 2 * length]
        rings = []
        if length > 2:
            ring_count, point_count = struct.unpack_from("<ii", record, 36)
            points = list(struct.iter_unpack("<dd", record[44 + 4 * ring_count :]))
            ring_starts = struct.unpack_from(f"<{ring_count}i", record, 44)
            rings = [
                points[start:stop]
                for start, stop in pairwise([*ring_starts, point_count])
            ]
        dbf_records.read(1)
        raw_fields = [
            (field_type, dbf_records.read(width).decode().strip(" "))
            for field_type, width in FIELDS
        ]
        attributes = [
            field_type(text) if text else None for field_type, text in raw_fields
        ]
        features.append((attributes, rings, members.get("prj", b"").decode() or None))
    return features


def make_inverse_conic_projection(wkt: str):
    """Build the inverse Lambert conformal conic projection from Snyder's formulas, solving for latitude iteratively."""
    params = {
        name: float(value) for name, value in re.findall(r'"(\w+)",([-\d.]+)\]', wkt)
    }
    meters_per_unit = list(params.values())[-1]
    e = math.sqrt(1 - (1 - 1 / 298.257222101) ** 2)

    def compute_ellipsoid_factor(latitude):
        return ((1 - e * math.sin(latitude)) / (1 + e * math.sin(latitude))) ** (e / 2)

    latitude_params = (
        "Standard_Parallel_1",
        "Standard_Parallel_2",
        "Latitude_Of_Origin",
    )
    latitudes = [math.radians(params[name]) for name in latitude_params]
    m1, m2, _ = (math.cos(p) / math.sqrt(1 - (e * math.sin(p)) ** 2) for p in latitudes)
    t1, t2, t0 = (
        math.tan(math.pi / 4 - p / 2) / compute_ellipsoid_factor(p) for p in latitudes
    )
    n = math.log(m1 / m2) / math.log(t1 / t2)
    scale = 6378137 * m1 / (n * t1**n)

    def to_lon_lat(x, y):
        east = (x - params["False_Easting"]) * meters_per_unit
        south = scale * t0**n - (y - params["False_Northing"]) * meters_per_unit
        t = (math.hypot(east, south) / scale) ** (1 / n)
        latitude = 0.0
        for _ in range(9):
            latitude = math.pi / 2 - 2 * math.atan(
                t * compute_ellipsoid_factor(latitude)
            )
        return params["Central_Meridian"] + math.degrees(
            math.atan2(east, south) / n
        ), math.degrees(latitude)

    return to_lon_lat


def compute_exact_centroid(rings: list, wkt: str | None) -> tuple:
    """Compute the polygon centroid in degrees using exact rational arithmetic."""
    if wkt and "Lambert_Conformal_Conic" in wkt:
        to_lon_lat = make_inverse_conic_projection(wkt)
        rings = [[to_lon_lat(*point) for point in ring] for ring in rings]
    elif not wkt or not wkt.startswith("GEOGCS"):
        rings = []
    twice_area = x_moment = y_moment = 0
    for ring in rings:
        for (x1, y1), (x2, y2) in pairwise((Fraction(x), Fraction(y)) for x, y in ring):
            cross = x1 * y2 - x2 * y1
            twice_area = twice_area + cross
            x_moment = x_moment + (x1 + x2) * cross
            y_moment = y_moment + (y1 + y2) * cross
    return (
        (float(x_moment / twice_area / 3), float(y_moment / twice_area / 3))
        if twice_area
        else (None, None)
    )


@pytest.fixture(scope="module")
def features(busy_city_dir) -> dict[tuple[int, int], tuple]:
    """Map each (release ID, feature number) to its attributes, rings, coordinate system and centroid."""
    archives = (
        pq.read_table(f"{busy_city_dir}/zone_archives.parquet")
        .sort_by("release_id")
        .to_pylist()
    )
    return {
        (archive["release_id"], feature_no): (
            attributes,
            rings,
            wkt,
            compute_exact_centroid(rings, wkt),
        )
        for archive in archives
        for feature_no, (attributes, rings, wkt) in enumerate(
            read_features(archive["zip_bytes"] or b""), start=1
        )
    }


def test_feature_summaries_match_reference(spark, busy_city_dir, features):
    expected = []
    for key, (attributes, rings, wkt, _) in features.items():
        points = np.array([point for ring in rings for point in ring])
        bounds = (*points.min(axis=0), *points.max(axis=0)) if rings else (None,) * 4
        expected.append((*key, *attributes, len(rings), len(points), *bounds, wkt))
    assert (
        to_sorted_tuples(zone_releases.read_zone_archives(spark, busy_city_dir))
        == expected
    )


def test_centroids_match_reference_in_every_coordinate_system(
    spark, busy_city_dir, features
):
    expected = [
        (*key, attributes[4], *centroid)
        for key, (attributes, _, _, centroid) in features.items()
    ]
    actual = to_sorted_tuples(
        zone_releases.archive_zone_centroids(spark, busy_city_dir)
    )
    np.testing.assert_allclose(
        np.array(actual, float), np.array(expected, float), rtol=0, atol=1e-10
    )


def test_single_merge_matches_sequential_release_upserts(
    spark, busy_city_dir, features
):
    lookup_rows = {
        row
        for row in to_sorted_tuples(run_sql(busy_city_dir, "${read_zone_csv_files}"))
        if None not in row
    }
    shape_rows = {
        (release_id, location_id, borough, zone, length, area, *centroid)
        for (release_id, _), (
            (_, length, area, zone, location_id, borough),
            _,
            _,
            centroid,
        ) in features.items()
    }
    batches = {}
    for shape_row in shape_rows:
        for lookup_row in lookup_rows:
            if shape_row[:4] == lookup_row[:4] and None not in shape_row:
                batches.setdefault(shape_row[0], []).append(
                    (*shape_row[1:4], *np.float32(shape_row[4:]).tolist())
                )

    dimension = to_sorted_tuples(run_sql(busy_city_dir, "${build_dim_locations}"))
    for _, batch in sorted(batches.items()):
        upserted_ids = {row[0] for row in batch}
        dimension = [row for row in dimension if row[0] not in upserted_ids] + batch
    assert to_sorted_tuples(
        zone_releases.upsert_dim_locations(spark, busy_city_dir)
    ) == sorted(dimension)
