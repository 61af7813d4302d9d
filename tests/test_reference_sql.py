"""Each query with reference SQL returns the same rows as DuckDB over the same tables (sf0.01)."""

from __future__ import annotations

import pytest

from sensorlake.plans import catalog, conformed, csv_jobs, dimensions, fields, profile, quality
from tests.conftest import assert_same_rows

CASES = [
    (conformed.conform_gps_gga, conformed.CONFORMED_GGA_SQL),
    (conformed.conform_gps_gst, conformed.CONFORMED_GST_SQL),
    (conformed.conform_gps_vtg, conformed.CONFORMED_VTG_SQL),
    (conformed.conform_encoder, conformed.CONFORMED_ENCODER_SQL),
    (conformed.conform_trigger, conformed.CONFORMED_TRIGGER_SQL),
    (conformed.conform_laser_scan, conformed.CONFORMED_SCAN_SQL),
    (conformed.conform_custom_topic, conformed.CONFORMED_ROSOUT_SQL),
    (conformed.union_antennas, conformed.SINGLE_GGA_TABLE_SQL),
    (conformed.recording_front_fixes, conformed.FRONT_FIXES_SQL),
    (conformed.read_table_where, conformed.ENCODER_OF_RECORDING_SQL),
    (conformed.lookup_attribute, conformed.RECORDING_ID_LOOKUP_SQL),
    (conformed.assign_row_ids, conformed.ENCODER_ROW_IDS_SQL),
    (conformed.append_table, conformed.FRONT_GGA_TWICE_SQL),
    (profile.distinct_topics, profile.FIRST_SEEN_TOPICS_SQL),
    (profile.topic_fields, profile.LAST_FIELD_NAMES_SQL),
    (profile.topic_summary, profile.TOPIC_RATES_SQL),
    (profile.preview_rows, profile.FIRST_THREE_MESSAGES_SQL),
    (profile.route_topics, profile.TOPIC_ROUTES_SQL),
    (profile.filter_topics, profile.DEFAULT_TOPIC_MESSAGES_SQL),
    (profile.read_bag, profile.ENVELOPES_ON_TOPICS_SQL),
    (profile.load_report, profile.LOAD_SIZES_SQL),
]

OPTIONAL = []
for module, names in ((dimensions, "dimensions"), (quality, "quality"), (catalog, "catalog"), (csv_jobs, "csv")):
    OPTIONAL.extend(getattr(module, "REFERENCE_CASES", []))


@pytest.mark.parametrize("query,sql", CASES + OPTIONAL, ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_reference_sql(spark, sf001, duck, query, sql):
    assert_same_rows(query(spark, sf001), duck.execute(sql))

CASES_DIMENSIONS = [
    (dimensions.encode_first_seen, dimensions.FIRST_SEEN_STATION_IDS_SQL),
    (dimensions.strip_quotes, dimensions.STRIPPED_STATION_NAMES_SQL),
    (dimensions.topic_from_path, dimensions.CSV_PATH_TOPICS_SQL),
    (dimensions.export_path, dimensions.EXPORT_PATHS_SQL),
    (dimensions.classify_bags, dimensions.LISTED_BAG_KINDS_SQL),
    (dimensions.input_manifest, dimensions.MANIFEST_SQL),
    (dimensions.number_bags, dimensions.BAG_NUMBERS_SQL),
    (dimensions.stamp_to_timestamp, dimensions.HEADER_TIMESTAMPS_SQL),
    (dimensions.get_or_create_keys, dimensions.STATION_KEYS_SQL),
    (dimensions.resolve_base_station, dimensions.STATION_IDS_OF_FIXES_SQL),
    (dimensions.apply_defaults_to_new_stations, dimensions.NEW_STATION_DEFAULTS_SQL),
    (dimensions.insert_returning, dimensions.INSERTED_RECORDINGS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES_DIMENSIONS, ids=lambda x: getattr(x, "__name__", "sql"))
def test_dimensions_match_reference_sql(spark, sf001, duck, query, sql):
    assert_same_rows(query(spark, sf001), duck.execute(sql))

CASES_QUALITY_CATALOG = [
    (quality.check_not_null, quality.REQUIRED_NULLS_SQL),
    (quality.check_lengths, quality.OVERLONG_VALUES_SQL),
    (quality.check_domains, quality.OUT_OF_DOMAIN_SQL),
    (quality.check_unique, quality.DUPLICATE_KEYS_SQL),
    (quality.check_foreign_keys, quality.ORPHAN_KEYS_SQL),
    (quality.validated_load, quality.REJECTED_MESSAGES_SQL),
    (catalog.bag_catalog_rows, catalog.TRIP_RECORDINGS_SQL),
    (catalog.trip_context, catalog.TRIP_SUMMARY_SQL),
    (catalog.attach_pose, catalog.LATEST_FIX_PER_SCAN_SQL),
    (catalog.spatial_lookup, catalog.STATION_NEIGHBOURS_SQL),
    (catalog.index_lidar_packets, catalog.LIDAR_INDEX_SQL),
    (catalog.index_camera_frames, catalog.CAMERA_INDEX_SQL),
    (catalog.recording_context, catalog.SENSOR_CONTEXT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES_QUALITY_CATALOG, ids=lambda x: getattr(x, "__name__", "sql"))
def test_quality_and_catalog_match_reference_sql(spark, sf001, duck, query, sql):
    assert_same_rows(query(spark, sf001), duck.execute(sql))


FIELD_CASES = [
    (fields.project_fields, fields.PROJECTED_FIELDS_SQL),
    (fields.rename_columns, fields.RENAMED_FIELDS_SQL),
    (fields.align_columns, fields.ALIGNED_ROWS_SQL),
    (fields.tag_recording, fields.TAGGED_MESSAGES_SQL),
    (fields.publish_time, fields.PUBLISH_TIMES_SQL),
    (fields.gps_time, fields.GPS_TIMES_SQL),
    (fields.record_time, fields.RECORD_TIMES_SQL),
    (profile.recording_dropouts, profile.MEDIAN_GAP_DROPOUTS_SQL),
]


@pytest.mark.parametrize("query,sql", FIELD_CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_field_steps_match_reference_sql(spark, sf001, duck, query, sql):
    assert_same_rows(query(spark, sf001), duck.execute(sql))
