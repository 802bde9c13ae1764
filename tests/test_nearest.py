import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyworks.operators import nearest
from tallyworks.sources.workspace import IterationState
from tests.compare import collect_sorted_rows


def create_points_df(spark, points):
    columns = {
        "latitude": points[:, 0],
        "longitude": points[:, 1],
        "id": np.arange(len(points)),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(2)


def compute_distances_km(location, sites):
    lat1 = np.radians(location[0])
    lat2 = np.radians(sites[:, 0])
    dlon = np.radians(sites[:, 1] - location[1])
    sin_angle = np.hypot(
        np.cos(lat2) * np.sin(dlon),
        np.cos(lat1) * np.sin(lat2) - np.sin(lat1) * np.cos(lat2) * np.cos(dlon),
    )
    return 6371 * np.arctan2(
        sin_angle,
        np.sin(lat1) * np.sin(lat2) + np.cos(lat1) * np.cos(lat2) * np.cos(dlon),
    )


def assert_equals_brute_force(spark, locations, sites):
    actual = collect_sorted_rows(
        nearest.find_nearest_sites(
            create_points_df(spark, locations),
            create_points_df(spark, sites),
            F.col("id"),
        )
    )
    assert [row[:2] for row in actual] == sorted(set(map(tuple, locations.tolist())))
    for *location, site_id, distance in actual:
        distances_km = compute_distances_km(location, sites)
        distances_m = np.round(1000 * distances_km)
        assert site_id == np.flatnonzero(distances_m == distances_m.min())[-1]
        assert distance == pytest.approx(distances_km[site_id], abs=1e-8)


def test_clusters_poles_and_antimeridian_match_brute_force_with_few_candidates(
    spark, monkeypatch, as_if_large
):
    def generate_points(size):
        uniform = rng.uniform(-1, 1, (size, 2)) * [90, 180]
        city_cluster = [48.2, 11.5] + rng.normal(0, 0.05, (size, 2))
        submetre_cluster = [-33.5, 151] + rng.normal(0, 1e-7, (size, 2))
        return np.vstack([uniform, city_cluster, submetre_cluster])

    row_counts = []
    advance = IterationState.advance
    rng = np.random.default_rng(0)
    monkeypatch.setattr(
        IterationState,
        "advance",
        lambda *args: row_counts.append((df := advance(*args)).count()) or df,
    )
    sites = np.vstack(
        [
            generate_points(1000),
            [[90, 0], [90, 77], [10, 179.999], [-20, -180], [5, 5], [5, 5]],
        ]
    )
    locations = np.vstack(
        [
            generate_points(100),
            [[90, -120], [-90, 0], [10, -179.999], [-20, 180], [5, 5], [5, 5]],
        ]
    )
    assert_equals_brute_force(spark, locations, sites)
    assert max(row_counts) < 6 * len(locations)


def test_handles_antipodal_sites_and_empty_site_table(spark):
    locations = np.array([[0.0, 0.0], [1e-7, 0.0], [0.0, 180.0]])
    assert_equals_brute_force(
        spark, locations, np.array([[0.0, 180.0], [0.0, -179.99999999]])
    )
    assert nearest.find_nearest_sites(
        create_points_df(spark, locations),
        create_points_df(spark, locations[:0]),
        F.col("id"),
    ).isEmpty()
