"""Every report with reference SQL matches DuckDB over the same tables."""

from __future__ import annotations

import pytest

from farebox.plans import audits, demand
from tests.compare import rows_equal, spark_rows

CASES = [
    (demand.trips_by_hour_weekend, demand.TRIPS_BY_HOUR_WEEKEND_SQL),
    (demand.trips_by_hour_weekday, demand.TRIPS_BY_HOUR_WEEKDAY_SQL),
    (demand.trips_by_borough_month, demand.TRIPS_BY_BOROUGH_MONTH_SQL),
    (demand.trips_by_year, demand.TRIPS_BY_YEAR_SQL),
    (demand.top_payment_by_day_type, demand.TOP_PAYMENT_BY_DAY_TYPE_SQL),
    (demand.top_payment_by_month, demand.TOP_PAYMENT_BY_MONTH_SQL),
    (demand.trips_by_year_month, demand.TRIPS_BY_YEAR_MONTH_SQL),
    (demand.trips_by_borough_year, demand.TRIPS_BY_BOROUGH_YEAR_SQL),
    (demand.weekend_weekday_by_year, demand.WEEKEND_WEEKDAY_BY_YEAR_SQL),
    (demand.hourly_demand_by_zone, demand.HOURLY_DEMAND_BY_ZONE_SQL),
    (demand.borough_hour_profile, demand.BOROUGH_HOUR_PROFILE_SQL),
    (demand.od_borough_matrix, demand.OD_BOROUGH_MATRIX_SQL),
    (demand.trips_by_payment_label, demand.TRIPS_BY_PAYMENT_LABEL_SQL),
    (demand.daily_trip_counts, demand.DAILY_TRIP_COUNTS_SQL),
    (demand.rolling_7day_trips, demand.ROLLING_7DAY_TRIPS_SQL),
    (demand.month_over_month_growth, demand.MONTH_OVER_MONTH_GROWTH_SQL),
    (demand.revenue_by_month, demand.REVENUE_BY_MONTH_SQL),
    (demand.payment_mix_by_year, demand.PAYMENT_MIX_BY_YEAR_SQL),
    (demand.busiest_hour_per_borough, demand.BUSIEST_HOUR_PER_BOROUGH_SQL),
    (demand.top_zones_per_borough, demand.TOP_ZONES_PER_BOROUGH_SQL),
    (demand.top_routes, demand.TOP_ROUTES_SQL),
    (demand.airport_pickups_by_month, demand.AIRPORT_PICKUPS_BY_MONTH_SQL),
    (demand.avg_distance_duration_by_borough_month, demand.AVG_DISTANCE_DURATION_BY_BOROUGH_MONTH_SQL),
    (demand.trips_with_zones, demand.TRIPS_WITH_ZONES_SQL),
    (audits.range_audit, audits.RANGE_AUDIT_SQL),
    (audits.cleaning_rule_audit, audits.CLEANING_RULE_AUDIT_SQL),
    (audits.cleaning_yield_by_period, audits.CLEANING_YIELD_BY_PERIOD_SQL),
    (audits.column_profile, audits.COLUMN_PROFILE_SQL),
    (audits.distinct_value_counts, audits.DISTINCT_VALUE_COUNTS_SQL),
    (audits.invalid_code_report, audits.INVALID_CODE_REPORT_SQL),
    (audits.null_profile_by_file, audits.NULL_PROFILE_BY_FILE_SQL),
    (audits.late_rows_by_file, audits.LATE_ROWS_BY_FILE_SQL),
    (audits.amount_consistency_check, audits.AMOUNT_CONSISTENCY_CHECK_SQL),
    (audits.deduplicate_trips, audits.DEDUPLICATE_TRIPS_SQL),
    (audits.unmatched_zone_ids, audits.UNMATCHED_ZONE_IDS_SQL),
    (audits.decode_trip_codes, audits.DECODE_TRIP_CODES_SQL),
    (audits.top_distance_outliers, audits.TOP_DISTANCE_OUTLIERS_SQL),
    (audits.multi_day_trips, audits.MULTI_DAY_TRIPS_SQL),
    (demand.trip_speed_bands, demand.TRIP_SPEED_BANDS_SQL),
    (demand.tip_share_by_pickup_borough, demand.TIP_SHARE_BY_PICKUP_BOROUGH_SQL),
    (audits.rule_rejections_by_vendor, audits.RULE_REJECTIONS_BY_VENDOR_SQL),
    (demand.implausible_speed_trips, demand.IMPLAUSIBLE_SPEED_TRIPS_SQL),
    (demand.hourly_average_per_day, demand.HOURLY_AVERAGE_PER_DAY_SQL),
    (demand.borough_monthly_average, demand.BOROUGH_MONTHLY_AVERAGE_SQL),
    (audits.speed_rule_audit, audits.SPEED_RULE_AUDIT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, duck, tables_dir, query, sql):
    actual = spark_rows(query(spark, tables_dir))
    expected = duck.execute(sql).fetchall()
    assert actual or not expected
    rows_equal(actual, expected)


_ODD = {}


def _odd_duck(folder):
    if folder not in _ODD:
        import duckdb

        con = duckdb.connect()
        for t in ("trip_records", "trip_records_legacy", "taxi_zones"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        _ODD[folder] = con
    return _ODD[folder]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql_on_odd_rows(spark, query, sql):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    rows_equal(spark_rows(query(spark, folder)), _odd_duck(folder).execute(sql).fetchall())
