"""Each job against the same query written independently in DuckDB SQL.

Runs on the smallest scale and on the copy of the tables with nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import pytest

from lotshift import jobs
from lotshift.plans import equivalent_sql as sql
from tests.conftest import assert_same, data_dir, duck_for

CASES = {
    "ingest_lot_panel": sql.INGEST_LOT_PANEL,
    "borough_code": sql.BOROUGH_CODE,
    "unpack_parent_key": sql.UNPACK_PARENT_KEY,
    "parse_split_dates": sql.PARSE_SPLIT_DATES,
    "bbl_as_number": sql.BBL_AS_NUMBER,
    "class_group_of": sql.CLASS_GROUP_OF,
    "zero_area_to_null": sql.ZERO_AREA_TO_NULL,
    "replace_zero_area": sql.REPLACE_ZERO_AREA,
    "office_class_flag": sql.OFFICE_CLASS_FLAG,
    "changed_sites": sql.CHANGED_SITES,
    "classify_use": sql.CLASSIFY_USE,
    "site_year_area": sql.SITE_YEAR_AREA,
    "site_profile": sql.SITE_PROFILE,
    "select_conversions": sql.SELECT_CONVERSIONS,
    "conversion_history": sql.CONVERSION_HISTORY,
    "site_year_sums": sql.SITE_YEAR_SUMS,
    "new_building_test": sql.NEW_BUILDING_TEST,
    "median_area_by_use": sql.MEDIAN_AREA_BY_USE,
    "year_bounds_by_use": sql.YEAR_BOUNDS_BY_USE,
    "boundary_row_values": sql.BOUNDARY_ROW_VALUES,
    "office_before_res": sql.OFFICE_BEFORE_RES,
    "lot_sequence": sql.LOT_SEQUENCE,
    "site_year_lot_count": sql.SITE_YEAR_LOT_COUNT,
    "latest_site_rows": sql.LATEST_SITE_ROWS,
    "newest_row_per_lot": sql.NEWEST_ROW_PER_LOT,
    "current_stock": sql.CURRENT_STOCK,
    "repair_stock_area": sql.REPAIR_STOCK_AREA,
    "fill_area_from_latest": sql.FILL_AREA_FROM_LATEST,
    "rounded_median_area": sql.ROUNDED_MEDIAN_AREA,
    "area_change_ratios": sql.AREA_CHANGE_RATIOS,
    "sites_with_residential_row": sql.SITES_WITH_RESIDENTIAL_ROW,
    "office_rows_first_of_site": sql.OFFICE_ROWS_FIRST_OF_SITE,
    "class_before_first_res": sql.CLASS_BEFORE_FIRST_RES,
    "panel_period_order": sql.PANEL_PERIOD_ORDER,
    "sorted_area_listing": sql.SORTED_AREA_LISTING,
    "lot_points": sql.LOT_POINTS,
    "duplicate_lot_years": sql.DUPLICATE_LOT_YEARS,
    "lot_year_gaps": sql.LOT_YEAR_GAPS,
    "class_transition_counts": sql.CLASS_TRANSITION_COUNTS,
    "locate_history": sql.LOCATE_HISTORY,
    "repair_history": sql.REPAIR_HISTORY,
    "history_labels_join": sql.HISTORY_LABELS_JOIN,
    "listed_by_zone": sql.LISTED_BY_ZONE,
    "listed_area_totals": sql.LISTED_AREA_TOTALS,
    "repair_stock_coords": sql.REPAIR_STOCK_COORDS,
    "locate_stock": sql.LOCATE_STOCK,
    "converted_by_zone": sql.CONVERTED_BY_ZONE,
    "office_by_zone": sql.OFFICE_BY_ZONE,
    "latest_office_totals": sql.LATEST_OFFICE_TOTALS,
    "converted_buildings_report": sql.CONVERTED_BUILDINGS_REPORT,
    "conversion_share_report": sql.CONVERSION_SHARE_REPORT,
    "conversion_events_report": sql.CONVERSION_EVENTS_REPORT,
    "converted_by_year_report": sql.CONVERTED_BY_YEAR_REPORT,
    "notebook_converted_buildings": sql.NOTEBOOK_CONVERTED_BUILDINGS,
    "notebook_conversion_share": sql.NOTEBOOK_CONVERSION_SHARE,
    "notebook_conversion_events": sql.NOTEBOOK_CONVERSION_EVENTS,
    "lots_in_zones": sql.LOTS_IN_ZONES,
    "lot_zone": sql.LOT_ZONE,
    "zone_use_area_by_year": sql.ZONE_USE_AREA_BY_YEAR,
    "quarantine_bad_lots": sql.QUARANTINE_BAD_LOTS,
    "panel_null_profile": sql.PANEL_NULL_PROFILE,
    "merge_lot_updates": sql.MERGE_LOT_UPDATES,
    "stream_lot_updates": sql.STREAM_LOT_UPDATES,
    "update_arrivals_by_week": sql.UPDATE_ARRIVALS_BY_WEEK,
    "ingest_zone_layer": sql.INGEST_ZONE_LAYER,
    "lot_use_spells": sql.LOT_USE_SPELLS,
    "converted_area_by_class_pair": sql.CONVERTED_AREA_BY_CLASS_PAIR,
    "zone_layer_checks": sql.ZONE_LAYER_CHECKS,
    "nearest_conversions": sql.NEAREST_CONVERSIONS,
    "office_area_account": sql.OFFICE_AREA_ACCOUNT,
    "match_permits_to_sites": sql.MATCH_PERMITS_TO_SITES,
    "identify_buildings": sql.IDENTIFY_BUILDINGS,
    "check_conversions_by_permits": sql.CHECK_CONVERSIONS_BY_PERMITS,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    path = data_dir(folder)
    df = getattr(jobs, name)(spark, path)
    assert_same(df, duck_for(path), CASES[name])
