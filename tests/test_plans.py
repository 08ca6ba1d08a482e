"""Physical plans stay on the JVM and never pair every point with every polygon."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from civitas.plans import (air, crime, inspections, neighborhoods, overview, permits, profile, rentals, requests,
                           river, transit, trees, weather)

JOBS = [
    neighborhoods.neighborhood_polygons, neighborhoods.neighborhood_centroids,
    profile.tag_points_to_neighborhoods, profile.neighborhood_profile, profile.map_centers,
    crime.crime_ingest, crime.crime_choropleth, crime.crime_report, crime.crime_weekly_tiles,
    crime.top_offenses_by_neighborhood, crime.choropleth_shades,
    requests.service_requests_harmonize, requests.service_requests_choropleth, requests.unmapped_request_counts,
    permits.permits_ingest, permits.permits_monthly, permits.mart_page, permits.permit_valuation_running_total,
    trees.trees_summary, trees.approx_species_per_neighborhood,
    inspections.inspections_latest_per_permit, inspections.inspections_report, inspections.approx_score_percentiles,
    air.air_quality_report, weather.weather_report, rentals.rentals_report, river.river_report,
    transit.transit_route_frequency, transit.busiest_routes, transit.transit_summary,
    overview.overview_headlines,
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF",
             "BroadcastNestedLoopJoin", "CartesianProduct")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_has_no_python_stage_or_product_join(spark, sf0001, job):
    # A job that writes its table returns a scan of it; the plan of interest is the one before
    unwritten = {"write": False} if "write" in inspect.signature(job).parameters else {}
    text = plan_text(job(spark, sf0001, **unwritten))
    assert not [op for op in FORBIDDEN if op in text]


def test_point_tagging_broadcasts_cells_and_reads_only_needed_columns(spark, sf0001):
    text = plan_text(profile.tag_points_to_neighborhoods(spark, sf0001))
    assert "BroadcastHashJoin LeftOuter BuildRight" in text
    assert "ReadSchema: struct<OBJECTID:bigint,longitude:double,latitude:double>" in text


def test_air_filters_reach_the_scan(spark, sf0001):
    text = plan_text(air.air_quality_monthly(spark, sf0001))
    assert "PushedFilters: [IsNotNull(state_code), EqualTo(state_code,41), In(county_code," in text


@pytest.mark.parametrize("job, partial", [
    (crime.crime_by_type, "partial_first"),
    (lambda s, d: inspections.latest(inspections.inspections_frame(s, d)), "partial_min_by"),
    (air.air_quality_monthly, "partial_max_by"),
    (rentals.rentals_map, "partial_min_by"),
], ids=["crime_copies", "latest_inspection", "highest_aqi", "first_rental"])
def test_one_row_per_key_combines_before_the_shuffle(spark, sf0001, job, partial):
    # A key holding a third of the rows must send one row per map task, not all of its rows.
    text = plan_text(job(spark, sf0001))
    assert partial in text
    assert text.index(partial) > text.index("Exchange")


def test_top_k_per_station_limits_before_the_shuffle(spark, sf0001):
    text = plan_text(weather.weather_wettest_days(spark, sf0001))
    assert "WindowGroupLimit" in text and "Partial" in text
