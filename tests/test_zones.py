"""Tests for geometry operations, zone cleaning and zone releases."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from tests import samples
from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.samples import make_df, make_lookup_row, shape, make_square_ring
from tripmart.operators import polygons, zones
from tripmart.plans import steps, zone_loads, zone_releases
from tripmart.schemas import ZONE_LOOKUP_SCHEMA, ZONE_SHAPES_SCHEMA

CLARKE_1866_WKT = samples.DEGREES_WKT.replace(
    "6378137.0,298.257222101", "6378206.4,294.9786982"
)


def features(spark, *shapes):
    rows = [
        feature | dict(objectid=object_id) for object_id, feature in enumerate(shapes)
    ]
    return polygons.with_named_system(make_df(spark, rows, ZONE_SHAPES_SCHEMA))


def reproject_to_degrees(spark, wkt, x, y):
    feature_df = features(spark, shape(1, [[dict(x=x, y=y)]])).withColumn(
        "crs_text", lit(wkt).cast("string")
    )
    return to_sorted_tuples(
        polygons.reproject_polygons(polygons.with_described_system(feature_df)).select(
            "longitude", "latitude"
        )
    )


def test_centroids_weight_parts_by_area_and_subtract_holes(spark):
    features_df = features(
        spark,
        shape(1, [make_square_ring(0, 0, 4), make_square_ring(1, 1, 1, hole=True)]),
        shape(2, [make_square_ring(0, 0, 2), make_square_ring(4, 0, 1)]),
    )
    actual = to_sorted_tuples(polygons.polygon_centroids(features_df, "objectid"))
    assert actual == [
        pytest.approx((0, 61 / 30, 61 / 30)),
        pytest.approx((1, 1.7, 0.9)),
    ]


def test_centroid_is_null_for_zero_area_or_unsupported_crs(spark):
    collinear_ring = [
        dict(x=-74 + offset, y=40 + 3 * offset)
        for offset in (0.001, 0.002, 0.007, 0.001)
    ]
    invalid_shapes = [
        shape(1, rings) for rings in (None, [], [[]], [collinear_ring])
    ] + [shape(1, [make_square_ring(0, 0, 1)], crs="epsg:4326")]
    centroids_df = polygons.polygon_centroids(
        features(spark, *invalid_shapes), "objectid"
    )
    assert to_sorted_tuples(centroids_df) == [
        (object_id, None, None) for object_id in range(len(invalid_shapes))
    ]


def test_zone_deduplication_ignores_ring_order_and_start_vertex(spark):
    ring_a = make_square_ring(990000.1, 200000.7, 3000.3)
    ring_b = make_square_ring(995000, 207000, 900)
    shapes = [
        shape(1, rings, crs="EPSG:2263")
        for rings in ([ring_a, ring_b], [ring_b, ring_a[2:] + ring_a[1:3]])
    ]
    assert zones.clean_zone_geometry(features(spark, *shapes)).count() == 1


@pytest.mark.parametrize("north", [1, -1])
def test_lambert_conic_matches_snyder_example_in_both_hemispheres(spark, north):
    latitudes = dict(
        Standard_Parallel_1=33 * north,
        Standard_Parallel_2=45 * north,
        Latitude_Of_Origin=23 * north,
    )
    wkt = samples.make_conic_wkt(
        0.5,
        CLARKE_1866_WKT,
        **latitudes,
        central_meridian=-96,
        False_Easting=100,
        False_Northing=-7,
    )
    actual = reproject_to_degrees(
        spark, wkt, 2 * 1894410.9 + 100, 2 * north * 1564649.5 - 7
    )
    assert actual == [pytest.approx((-75, 35 * north), abs=1e-6)]


def test_lambert_conic_supports_single_standard_parallel_on_sphere(spark):
    sphere_wkt = samples.DEGREES_WKT.replace("298.257222101", "0.0")
    wkt = samples.make_conic_wkt(
        1.0,
        sphere_wkt,
        Standard_Parallel_1=40,
        Latitude_Of_Origin=40,
        Central_Meridian=10,
    )
    assert reproject_to_degrees(spark, wkt, 0.0, 0.0) == [
        pytest.approx((10, 40), abs=1e-12)
    ]


def test_reprojection_skips_unsupported_or_incomplete_crs(spark):
    conic_wkt = samples.make_conic_wkt(
        Standard_Parallel_1=40, Latitude_Of_Origin=40, Central_Meridian=10
    )
    grads_wkt = samples.DEGREES_WKT.replace("0.0174532925199433", "0.015707963267949")
    for wkt in (
        conic_wkt.replace("Lambert_Conformal_Conic", "Albers"),
        samples.make_conic_wkt(),
        grads_wkt,
        None,
    ):
        assert reproject_to_degrees(spark, wkt, 0.0, 0.0) == []


def test_dimension_join_requires_exact_names_and_fans_out_on_duplicate_keys(spark):
    lookup_rows = [
        make_lookup_row(1),
        make_lookup_row(1),
        make_lookup_row(1, service_zone="Call"),
    ]
    lookup_rows += [
        make_lookup_row(2, zone="zone 2"),
        make_lookup_row(3, service_zone=None),
    ]
    shapes = [
        shape(location_id, [make_square_ring(x, 0, 1)])
        for x, location_id in enumerate([1, 1, 2, 3])
    ]
    dimension_df = zones.dim_locations(
        zones.clean_zones(make_df(spark, lookup_rows, ZONE_LOOKUP_SCHEMA)),
        zones.clean_zone_geometry(features(spark, *shapes)),
    )
    assert to_sorted_tuples(dimension_df.select("location_id", "longitude")) == [
        (1, 0.5),
        (1, 0.5),
        (1, 1.5),
        (1, 1.5),
    ]


def test_negative_location_id_raises(spark):
    with pytest.raises(PySparkException, match="must not be negative"):
        zones.clean_zones(
            make_df(spark, [make_lookup_row(-1)], ZONE_LOOKUP_SCHEMA)
        ).collect()
    with pytest.raises(PySparkException, match="must not be negative"):
        zones.clean_zone_geometry(
            features(spark, shape(-1, [make_square_ring(0, 0, 1)]))
        ).collect()


def test_releases_are_upserted_in_order_and_skipped_releases_are_audited(
    spark, awkward_dir, lake
):
    city_rows = to_sorted_tuples(zone_loads.build_dim_locations(spark, awkward_dir))
    centroids = ((1, 21), (1000, 41), (1000, 51))
    released_rows = [
        (location_id, "North", f"Zone {location_id}", 4.0, 1.0, coord, coord)
        for location_id, coord in centroids
    ]
    expected = sorted([row for row in city_rows if row[0] != 1] + released_rows)

    assert (
        to_sorted_tuples(
            zone_releases.upsert_dim_locations(spark, awkward_dir, lake.root)
        )
        == expected
    )
    assert to_sorted_tuples(
        spark.read.parquet(f"{lake.root}/audit/skipped_releases").drop("snapshot")
    ) == [
        (3, "lookup: malformed location id"),
        (4, "lookup: unexpected header"),
        (5, "lookup: no content"),
        (6, "no zone is in both files"),
        (7, "lookup: missing"),
    ]


def test_steps_on_released_polygons(spark, awkward_dir):
    centroids = to_sorted_tuples(
        zone_releases.archive_zone_centroids(spark, awkward_dir).filter(
            "release_id IN (1, 7)"
        )
    )
    assert centroids == [
        (1, 1, 1, 21, 21),
        (1, 2, 1000, 31, 31),
        (1, 3, None, None, None),
        (7, 1, 3, None, None),
    ]
    assert to_sorted_tuples(steps.polygon_centroids(spark, awkward_dir))[-1] == (
        7,
        1,
        1,
        1,
    )
    assert to_sorted_tuples(steps.reproject_polygons(spark, awkward_dir))[1] == (
        1,
        1,
        1,
        2,
        20,
        22,
    )
    assert to_sorted_tuples(steps.cast_zone_columns(spark, awkward_dir))[0] == (
        1,
        1,
        4,
        1,
        "Zone 1",
        1,
        "North",
    )
    dimension_df = steps.dim_locations(spark, awkward_dir).select(
        "release_id", "location_id"
    )
    assert to_sorted_tuples(dimension_df) == [
        (1, 1),
        (1, 1000),
        (1, 1000),
        (2, 1000),
        (2, 1000),
    ]


def test_zipped_shapefile_centroids_match_parquet_centroids(spark, city_dir, tmp_path):
    state_plane_df = spark.read.parquet(f"{city_dir}/zone_shapes.parquet").filter(
        "crs = 'EPSG:2263'"
    )
    latitudes = dict(
        Standard_Parallel_1=40 + 40 / 60,
        Standard_Parallel_2=41 + 2 / 60,
        Latitude_Of_Origin=40 + 10 / 60,
    )
    wkt = samples.make_conic_wkt(
        1200 / 3937, **latitudes, Central_Meridian=-74, False_Easting=984250
    )
    shapes = [
        shape(row["objectid"], row["rings"])
        for row in state_plane_df.toArrow().to_pylist()
    ]
    archive = samples.make_zip_archive(samples.make_shapefile_members(shapes, wkt))
    data_dir = samples.write_inputs(
        tmp_path, zone_archives=[dict(release_id=1, zip_bytes=archive)]
    )

    actual_df = zone_releases.archive_zone_centroids(spark, data_dir)
    expected_df = polygons.polygon_centroids(
        polygons.with_named_system(state_plane_df), "objectid"
    )
    assert_same_rows(
        actual_df.selectExpr(
            "bigint(location_id) AS objectid", "longitude", "latitude"
        ),
        expected_df,
    )
