"""The same queries written as plain SQL for DuckDB, used to test the Spark jobs.

Each constant is one complete query over the input tables registered as views
under their own names (``tax_lots``, ``lot_updates``, ``zone_features``).  The
SQL is written independently of the Spark plans, row by row from each query's
definition, so a difference points at a bug in one of the two.

DuckDB notes: ``arg_max_null``/``arg_min_null`` keep NULL values like Spark's
``max_by``/``min_by``; ``round_even`` rounds half to even; division by zero is
guarded with ``nullif``; integer sums are cast back from HUGEINT.
"""

from __future__ import annotations


def _number_text(x: str) -> str:
    d = f"TRY_CAST({x} AS DOUBLE)"
    return f"CASE WHEN round({d}) = {d} THEN CAST(CAST({d} AS HUGEINT) AS VARCHAR) ELSE CAST({d} AS VARCHAR) END"


_APP_TEXT = "CAST(app_bbl AS VARCHAR)"
_DATE_RE = "'^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4})$'"
_Y = f"TRY_CAST(regexp_extract(app_date, {_DATE_RE}, 3) AS INTEGER)"
_YEAR4 = (
    f"CASE WHEN length(regexp_extract(app_date, {_DATE_RE}, 3)) = 4 THEN {_Y} "
    f"WHEN {_Y} >= 69 THEN {_Y} + 1900 ELSE {_Y} + 2000 END"
)
APP_DT = (
    f"CASE WHEN regexp_matches(app_date, {_DATE_RE}) THEN CAST(TRY_STRPTIME(printf('%04d-%02d-%02d', {_YEAR4}, "
    f"TRY_CAST(regexp_extract(app_date, {_DATE_RE}, 1) AS INTEGER), "
    f"TRY_CAST(regexp_extract(app_date, {_DATE_RE}, 2) AS INTEGER)), '%Y-%m-%d') AS DATE) END"
)

BORO_CODE = (
    "CASE WHEN borough = 'MN' THEN '1' WHEN borough = 'BX' THEN '2' WHEN borough = 'BK' THEN '3' "
    "WHEN borough = 'QN' THEN '4' WHEN borough = 'SI' THEN '5' "
    "WHEN borough IS NOT NULL THEN nullif(substr(bbl, 1, 1), '') END"
)

PARENT_KEY = (
    f"CASE WHEN app_bbl IS NULL OR app_bbl = 0 THEN NULL ELSE concat_ws('_', "
    f"coalesce({_number_text(f'substr({_APP_TEXT}, 1, 1)')}, 'NA'), "
    f"coalesce({_number_text(f'CASE WHEN length({_APP_TEXT}) > 5 THEN substr({_APP_TEXT}, 2, length({_APP_TEXT}) - 5) ELSE NULL END')}, 'NA'), "
    f"coalesce({_number_text(f'right({_APP_TEXT}, 4)')}, 'NA')) END"
)

RAW_COLS = (
    "src_row, year, borough, block, lot, bbl, app_bbl, app_date, address, zip_code, bldg_class, bldg_area, "
    "com_area, res_area, office_area, retail_area, garage_area, storage_area, factory_area, units_res, "
    "year_built, year_alter1, lon, lat"
)
LOT_COLS = RAW_COLS + ", boro_code, lot_key, parent_key, site_key, app_year, class_group"
CLASSIFIED_COLS = LOT_COLS + ", category"
SYA_COLS = CLASSIFIED_COLS + ", site_area, lot_count"

# Panel rows with derived keys, then the classification chain, as CTEs.
LOTS_CTE = f"""
lots0 AS (
  SELECT *, {BORO_CODE} AS boro_code, {PARENT_KEY} AS parent_key,
         CAST(year({APP_DT}) AS INTEGER) AS app_year, substr(bldg_class, 1, 1) AS class_group
  FROM tax_lots),
lots1 AS (
  SELECT *, concat_ws('_', coalesce({_number_text('boro_code')}, 'NA'),
                      coalesce(CAST(block AS VARCHAR), 'NA'), coalesce(CAST(lot AS VARCHAR), 'NA')) AS lot_key
  FROM lots0),
lots AS (SELECT {RAW_COLS}, boro_code, lot_key, parent_key, coalesce(parent_key, lot_key) AS site_key,
                app_year, class_group FROM lots1)"""

CHANGED_CTE = """
changed AS (
  SELECT site_key, CAST(count(DISTINCT bldg_class) + max(CASE WHEN bldg_class IS NULL THEN 1 ELSE 0 END) AS BIGINT)
         AS n_classes
  FROM lots GROUP BY site_key HAVING n_classes > 1)"""

# The office and residential tests of a row, and its use category from them.
USE_TESTS = """
    ((coalesce(class_group = 'O', false) OR coalesce(bldg_class IN ('RB', 'RC', 'R5'), false))
      AND office_area > res_area AND office_area > garage_area AND office_area > factory_area
      AND office_area > retail_area)
    OR office_area > (com_area + res_area + office_area + retail_area + garage_area + storage_area + factory_area)
      AS off_t,
    (coalesce(class_group IN ('C', 'D'), false)
      OR (coalesce(class_group = 'R', false)
          AND NOT coalesce(bldg_class IN ('RA', 'R5', 'RB', 'RC', 'RG', 'RH', 'RI', 'RK', 'RW', 'RS'), false)))
    AND (units_res > 2 OR res_area > 2500) AS res_t"""
CATEGORY = (
    "CASE WHEN off_t THEN 'OFF' WHEN NOT off_t THEN "
    "(CASE WHEN res_t THEN 'RES' WHEN NOT res_t THEN 'OTHER' END) END"
)

CLASSIFIED_CTE = f"""
tests AS (
  SELECT *,{USE_TESTS}
  FROM lots WHERE site_key IN (SELECT site_key FROM changed)),
classified AS (
  SELECT {LOT_COLS},
    {CATEGORY} AS category
  FROM tests)"""

SYA_CTE = f"""
sya_rows AS (
  SELECT * REPLACE (nullif(bldg_area, 0) AS bldg_area) FROM classified
  WHERE site_key IN (SELECT site_key FROM classified WHERE category IN ('OFF', 'RES'))),
sya_tot AS (
  SELECT site_key, year, CASE WHEN count(bldg_area) = count(*) THEN sum(bldg_area) END AS site_area,
         CAST(count(DISTINCT lot_key) AS BIGINT) AS lot_count
  FROM sya_rows GROUP BY site_key, year),
sya AS (
  SELECT r.*, t.site_area, t.lot_count FROM sya_rows r JOIN sya_tot t ON r.site_key = t.site_key AND r.year = t.year)"""

# Position of a row in year-then-input order, as one sortable number, and in
# newest-year-first order with ties by input position.
POS = "(CAST(year AS BIGINT) * 10000000000 + src_row)"
NEWEST_POS = "(-CAST(year AS BIGINT) * 10000000000 + src_row)"

PROFILE_CTE = f"""
prof0 AS (
  SELECT site_key,
    count(*) FILTER (WHERE category = 'OFF') AS n_off,
    count(*) FILTER (WHERE category = 'RES') AS n_res,
    median(nullif(site_area, 0)) FILTER (WHERE category = 'OFF') AS off_median,
    arg_max_null(nullif(site_area, 0), {POS}) FILTER (WHERE category = 'OFF') AS off_last,
    median(nullif(site_area, 0)) FILTER (WHERE category = 'RES') AS res_median,
    arg_min_null(nullif(site_area, 0), {POS}) FILTER (WHERE category = 'RES') AS res_first,
    max({POS}) FILTER (WHERE category = 'OFF') AS last_off,
    min({POS}) FILTER (WHERE category = 'RES') AS first_res,
    bool_or(coalesce(class_group = 'V', false)) AS ever_vacant,
    CASE WHEN count(*) FILTER (WHERE category = 'RES' AND year_built IS NULL) = 0
         THEN count(*) FILTER (WHERE category = 'RES' AND year_built > 2003) > 0 END AS newly_built,
    CASE WHEN count(year_alter1) = count(*) THEN CAST(sum(year_alter1) AS BIGINT) END AS alter_year_sum
  FROM sya GROUP BY site_key),
prof AS (
  SELECT site_key, n_off > 0 AND n_res > 0 AS has_both, off_median, off_last, res_median, res_first,
    (res_median - off_median) / nullif(off_median, 0) AS median_change,
    CASE WHEN n_off > 0 AND n_res > 0 THEN (res_first - off_last) / nullif(off_last, 0) END AS area_change,
    ever_vacant, newly_built, alter_year_sum,
    n_off > 0 AND n_res > 0 AND coalesce(last_off < first_res, false) AS converted,
    n_off > 0 AND n_res > 0 AND coalesce(last_off < first_res, false) AND NOT ever_vacant AS converted_standing
  FROM prof0)"""

SELECTED_CTE = f"""
selected AS (
  SELECT {SYA_COLS} FROM sya
  WHERE coalesce(borough = 'MN', false) AND site_key IN (
    SELECT site_key FROM prof WHERE converted_standing AND (abs(area_change) <= 0.5 OR area_change IS NULL)
      AND res_median >= 75000 AND newly_built = false))"""

HISTORY_CTE = f"""
hist0 AS (
  SELECT * FROM selected
  WHERE site_key IN (SELECT site_key FROM selected WHERE category = 'RES')
    AND coalesce(class_group IN ('C', 'D', 'O', 'R'), false)),
history AS (
  SELECT {SYA_COLS} FROM hist0
  QUALIFY row_number() OVER (PARTITION BY lot_key, year, bldg_class ORDER BY src_row) = 1)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


INGEST_LOT_PANEL = _with(LOTS_CTE) + f"SELECT {LOT_COLS} FROM lots"

BOROUGH_CODE = f"SELECT src_row, borough, {BORO_CODE} AS boro_code FROM tax_lots"

UNPACK_PARENT_KEY = f"SELECT src_row, app_bbl, {PARENT_KEY} AS parent_key FROM tax_lots"

PARSE_SPLIT_DATES = (
    f"SELECT src_row, app_date, {APP_DT} AS app_dt, CAST(year({APP_DT}) AS INTEGER) AS app_year "
    "FROM tax_lots WHERE app_date IS NOT NULL"
)

BBL_AS_NUMBER = (
    "SELECT src_row, bbl, CASE WHEN regexp_matches(bbl, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
    "AND round(TRY_CAST(bbl AS DOUBLE)) = TRY_CAST(bbl AS DOUBLE) THEN CAST(TRY_CAST(bbl AS DOUBLE) AS BIGINT) END "
    "AS bbl_num FROM tax_lots"
)

CLASS_GROUP_OF = (
    "SELECT src_row, bldg_class, substr(bldg_class, 1, 1) AS class_group, "
    "CASE WHEN bldg_class IS NOT NULL THEN substr(bldg_class, 2) END AS class_tail FROM tax_lots"
)

ZERO_AREA_TO_NULL = (
    "SELECT src_row, nullif(bldg_area, 0) AS bldg_area, nullif(units_res, 0) AS units_res, "
    "nullif(app_bbl, 0) AS app_bbl FROM tax_lots"
)

REPLACE_ZERO_AREA = (
    "SELECT src_row, CASE WHEN res_area = 0 THEN bldg_area ELSE res_area END AS res_area_filled FROM tax_lots"
)

OFFICE_CLASS_FLAG = (
    "SELECT src_row, (coalesce(substr(bldg_class, 1, 1) = 'O', false) OR coalesce(bldg_class IN ('RB', 'RC', 'R5'), false)) "
    "AS is_office, NOT (coalesce(substr(bldg_class, 1, 1) = 'O', false) OR coalesce(bldg_class IN ('RB', 'RC', 'R5'), false)) "
    "AS not_office FROM tax_lots"
)

CHANGED_SITES = _with(LOTS_CTE, CHANGED_CTE) + "SELECT site_key, n_classes FROM changed"

CLASSIFY_USE = _with(LOTS_CTE, CHANGED_CTE, CLASSIFIED_CTE) + f"SELECT {CLASSIFIED_COLS} FROM classified"

SITE_YEAR_AREA = _with(LOTS_CTE, CHANGED_CTE, CLASSIFIED_CTE, SYA_CTE) + f"SELECT {SYA_COLS} FROM sya"

SITE_PROFILE = _with(LOTS_CTE, CHANGED_CTE, CLASSIFIED_CTE, SYA_CTE, PROFILE_CTE) + "SELECT * FROM prof"

SELECT_CONVERSIONS = (
    _with(LOTS_CTE, CHANGED_CTE, CLASSIFIED_CTE, SYA_CTE, PROFILE_CTE, SELECTED_CTE) + "SELECT * FROM selected"
)

CONVERSION_HISTORY = (
    _with(LOTS_CTE, CHANGED_CTE, CLASSIFIED_CTE, SYA_CTE, PROFILE_CTE, SELECTED_CTE, HISTORY_CTE)
    + "SELECT * FROM history"
)

SITE_YEAR_SUMS = _with(LOTS_CTE) + (
    "SELECT site_key, year, CAST(count(*) AS BIGINT) AS n_rows, "
    "CASE WHEN count(bldg_area) = count(*) THEN sum(bldg_area) END AS area_strict, "
    "coalesce(sum(bldg_area), 0) AS area_present FROM lots GROUP BY site_key, year"
)

NEW_BUILDING_TEST = _with(LOTS_CTE, CHANGED_CTE, CLASSIFIED_CTE) + (
    "SELECT site_key, CAST(count(*) FILTER (WHERE category = 'RES') AS BIGINT) AS n_res, "
    "CASE WHEN count(*) FILTER (WHERE category = 'RES' AND year_built IS NULL) = 0 "
    "THEN count(*) FILTER (WHERE category = 'RES' AND year_built > 2003) > 0 END AS newly_built "
    "FROM classified GROUP BY site_key"
)

MEDIAN_AREA_BY_USE = _with(LOTS_CTE, CHANGED_CTE, CLASSIFIED_CTE) + (
    "SELECT site_key, median(bldg_area) FILTER (WHERE category = 'OFF') AS off_median, "
    "median(bldg_area) FILTER (WHERE category = 'RES') AS res_median FROM classified GROUP BY site_key"
)

YEAR_BOUNDS_BY_USE = _with(LOTS_CTE, CHANGED_CTE, CLASSIFIED_CTE) + (
    "SELECT site_key, min(year) FILTER (WHERE category = 'OFF') AS first_off_year, "
    "max(year) FILTER (WHERE category = 'OFF') AS last_off_year, "
    "min(year) FILTER (WHERE category = 'RES') AS first_res_year, "
    "max(year) FILTER (WHERE category = 'RES') AS last_res_year FROM classified GROUP BY site_key"
)

BOUNDARY_ROW_VALUES = _with(LOTS_CTE, CHANGED_CTE, CLASSIFIED_CTE) + (
    f"SELECT site_key, arg_max_null(bldg_class, {POS}) FILTER (WHERE category = 'OFF') AS off_last_class, "
    f"arg_max_null(bldg_area, {POS}) FILTER (WHERE category = 'OFF') AS off_last_area, "
    f"arg_min_null(bldg_class, {POS}) FILTER (WHERE category = 'RES') AS res_first_class, "
    f"arg_min_null(bldg_area, {POS}) FILTER (WHERE category = 'RES') AS res_first_area "
    "FROM classified GROUP BY site_key"
)

OFFICE_BEFORE_RES = _with(LOTS_CTE, CHANGED_CTE, CLASSIFIED_CTE) + (
    f"SELECT site_key, coalesce(count(*) FILTER (WHERE category = 'OFF') > 0 "
    f"AND count(*) FILTER (WHERE category = 'RES') > 0 "
    f"AND max({POS}) FILTER (WHERE category = 'OFF') < min({POS}) FILTER (WHERE category = 'RES'), false) "
    "AS office_first FROM classified GROUP BY site_key"
)

LOT_SEQUENCE = _with(LOTS_CTE) + (
    "SELECT src_row, lot_key, CAST(row_number() OVER (PARTITION BY lot_key ORDER BY year, src_row) AS INTEGER) "
    "AS seq FROM lots"
)

SITE_YEAR_LOT_COUNT = _with(LOTS_CTE) + (
    "SELECT l.src_row, l.site_key, l.year, c.lot_count FROM lots l JOIN "
    "(SELECT site_key, year, CAST(count(DISTINCT lot_key) AS BIGINT) AS lot_count FROM lots GROUP BY ALL) c "
    "ON l.site_key = c.site_key AND l.year = c.year"
)

LATEST_SITE_ROWS = _with(LOTS_CTE) + (
    f"SELECT {LOT_COLS} FROM lots QUALIFY year = max(year) OVER (PARTITION BY site_key)"
)

NEWEST_ROW_PER_LOT = _with(LOTS_CTE) + (
    f"SELECT {LOT_COLS} FROM lots QUALIFY row_number() OVER (PARTITION BY lot_key ORDER BY year DESC, src_row) = 1"
)

CURRENT_STOCK = _with(LOTS_CTE) + (
    f"SELECT * FROM (SELECT {LOT_COLS} FROM lots "
    "QUALIFY row_number() OVER (PARTITION BY lot_key ORDER BY year DESC, src_row) = 1) "
    "WHERE year = 2017 AND coalesce(borough = 'MN', false)"
)

_DONORS = f"""
donors AS (
  SELECT lot_key, arg_min_null(bldg_area, {NEWEST_POS}) AS d_bldg, arg_min_null(res_area, {NEWEST_POS}) AS d_res,
         arg_min_null(year, {NEWEST_POS}) AS d_year
  FROM (SELECT lot_key, year, src_row, bldg_area, res_area FROM lots WHERE bldg_area > 0) GROUP BY lot_key)"""

REPAIR_STOCK_AREA = _with(LOTS_CTE, _DONORS) + f"""
, stock AS (
  SELECT * FROM (SELECT * FROM lots QUALIFY row_number() OVER (PARTITION BY lot_key ORDER BY year DESC, src_row) = 1)
  WHERE year = 2017 AND coalesce(borough = 'MN', false))
SELECT s.* REPLACE (CASE WHEN s.bldg_area = 0 THEN d.d_bldg ELSE s.bldg_area END AS bldg_area,
                    CASE WHEN s.res_area = 0 THEN d.d_res ELSE s.res_area END AS res_area),
       d.d_year AS donor_year
FROM (SELECT {LOT_COLS} FROM stock) s LEFT JOIN donors d ON s.lot_key = d.lot_key"""

FILL_AREA_FROM_LATEST = _with(LOTS_CTE, _DONORS) + (
    "SELECT l.src_row, l.lot_key, CASE WHEN l.bldg_area = 0 THEN d.d_bldg ELSE l.bldg_area END AS bldg_area_filled, "
    "d.d_year AS donor_year FROM lots l LEFT JOIN donors d ON l.lot_key = d.lot_key"
)

ROUNDED_MEDIAN_AREA = _with(LOTS_CTE) + (
    "SELECT lot_key, round_even(median(bldg_area), 0) AS median_area FROM lots GROUP BY lot_key"
)

AREA_CHANGE_RATIOS = _with(LOTS_CTE) + """
SELECT src_row, lot_key, res_area + office_area AS use_total, prev_area,
       (bldg_area - prev_area) / nullif(prev_area, 0) AS rel_change,
       abs((bldg_area - prev_area) / nullif(prev_area, 0)) AS abs_change,
       office_area / nullif(bldg_area, 0) AS office_share
FROM (SELECT *, lag(bldg_area) OVER (PARTITION BY lot_key ORDER BY year, src_row) AS prev_area FROM lots)"""

SITES_WITH_RESIDENTIAL_ROW = _with(LOTS_CTE, CHANGED_CTE, CLASSIFIED_CTE) + (
    f"SELECT {CLASSIFIED_COLS} FROM classified "
    "WHERE site_key IN (SELECT site_key FROM classified WHERE category = 'RES')"
)

OFFICE_ROWS_FIRST_OF_SITE = _with(LOTS_CTE) + (
    "SELECT src_row, site_key, first_of_site FROM (SELECT *, "
    "row_number() OVER (PARTITION BY site_key ORDER BY year DESC, src_row) = 1 AS first_of_site FROM lots) "
    "WHERE (first_of_site AND coalesce(class_group = 'O', false)) OR coalesce(bldg_class IN ('RB', 'RC', 'R5'), false)"
)

CLASS_BEFORE_FIRST_RES = _with(LOTS_CTE) + """
, seqd AS (
  SELECT lot_key, year, bldg_class, coalesce(class_group IN ('C', 'D'), false) AS is_res,
         lag(bldg_class) OVER w AS prev_class, lag(year) OVER w AS prev_year,
         row_number() OVER w AS rn
  FROM lots WINDOW w AS (PARTITION BY lot_key ORDER BY year, src_row))
SELECT lot_key, arg_min(year, rn) AS first_res_year, arg_min(bldg_class, rn) AS res_class,
       arg_min_null(prev_class, rn) AS prev_class, arg_min_null(prev_year, rn) AS prev_year
FROM seqd WHERE is_res GROUP BY lot_key"""

PANEL_PERIOD_ORDER = (
    "SELECT src_row, year, CAST(row_number() OVER (ORDER BY year DESC, src_row) AS BIGINT) AS rank FROM tax_lots"
)

SORTED_AREA_LISTING = (
    "SELECT src_row, borough, bldg_area, CAST(row_number() OVER (ORDER BY borough ASC NULLS LAST, "
    "bldg_area DESC NULLS LAST, src_row) AS BIGINT) AS rank FROM tax_lots WHERE year = 2017"
)

LOT_POINTS = _with(LOTS_CTE) + (
    "SELECT src_row, lot_key, {'x': lon, 'y': lat} AS point FROM lots WHERE lat IS NOT NULL AND lon IS NOT NULL"
)

DUPLICATE_LOT_YEARS = _with(LOTS_CTE) + f"""
SELECT lot_key, year, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT row({RAW_COLS.replace('src_row, ', '')})) AS BIGINT) AS n_distinct,
       count(DISTINCT row({RAW_COLS.replace('src_row, ', '')})) > 1 AS conflicting,
       min(src_row) AS min_src_row
FROM lots GROUP BY lot_key, year HAVING count(*) > 1"""

LOT_YEAR_GAPS = _with(LOTS_CTE) + """
, spans AS (SELECT lot_key, min(year) AS first_year, max(year) AS last_year,
                   CAST(count(DISTINCT year) AS BIGINT) AS n_years, list(DISTINCT year) AS years
            FROM lots GROUP BY lot_key)
SELECT lot_key, first_year, last_year, n_years,
       list_sort(list_filter(CAST(range(first_year, last_year + 1) AS INTEGER[]), lambda y: NOT list_contains(years, y)))
         AS missing_years
FROM spans WHERE last_year - first_year + 1 > n_years"""

CLASS_TRANSITION_COUNTS = _with(LOTS_CTE) + """
, pairs AS (SELECT lot_key, year, class_group AS to_group,
                   lag(class_group) OVER (PARTITION BY lot_key ORDER BY year, src_row) AS from_group,
                   row_number() OVER (PARTITION BY lot_key ORDER BY year, src_row) AS rn
            FROM lots)
SELECT year, from_group, to_group, CAST(count(DISTINCT lot_key) AS BIGINT) AS n_lots,
       CAST(count(*) AS BIGINT) AS n_pairs
FROM pairs WHERE rn > 1 AND from_group IS DISTINCT FROM to_group GROUP BY ALL"""


# ---------------------------------------------------------------- zones and reports

FOCUS = "('Financial District', 'Tribeca', 'Civic Center', 'Midtown')"

ZONES_CTE = """
zones0 AS (
  SELECT zone_id, json_extract_string(feature, '$.properties.neighborhood') AS neighborhood,
         json_extract_string(feature, '$.geometry.type') AS gtype,
         json_extract(feature, '$.geometry.coordinates') AS coords
  FROM zone_features),
zones AS (
  SELECT zone_id, neighborhood,
         CASE WHEN gtype = 'Polygon' THEN [TRY_CAST(coords AS DOUBLE[][][])]
              WHEN gtype = 'MultiPolygon' THEN TRY_CAST(coords AS DOUBLE[][][][]) END AS parts
  FROM zones0),
zparts AS (SELECT zone_id, neighborhood, unnest(parts) AS part, generate_subscripts(parts, 1) AS pi
           FROM zones WHERE parts IS NOT NULL),
zrings AS (SELECT zone_id, neighborhood, pi, unnest(part) AS ring FROM zparts),
zedges AS (
  SELECT zone_id, neighborhood, pi, ring[i][1] AS x1, ring[i][2] AS y1, ring[i + 1][1] AS x2, ring[i + 1][2] AS y2
  FROM zrings, LATERAL (SELECT unnest(range(1, len(ring))) AS i))"""


def _contains_ctes(points: str, name: str) -> str:
    """CTE ``name`` (pid, zone_id, neighborhood): zones containing each point
    of CTE ``points`` (pid, x, y), boundary included, holes excluded."""
    cross = "((e.x2 - e.x1) * (p.y - e.y1) - (p.x - e.x1) * (e.y2 - e.y1))"
    return f"""
{name}_parts AS (
  SELECT p.pid, e.zone_id, e.neighborhood, e.pi,
         bool_or({cross} = 0 AND p.x BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                 AND p.y BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge,
         count(*) FILTER (WHERE ((e.y1 > p.y) <> (e.y2 > p.y)) AND (({cross} > 0) = (e.y2 > e.y1))) AS crossings
  FROM {points} p CROSS JOIN zedges e GROUP BY ALL),
{name} AS (
  SELECT pid, zone_id, any_value(neighborhood) AS neighborhood FROM {name}_parts
  GROUP BY pid, zone_id HAVING bool_or(on_edge OR crossings % 2 = 1))"""


def _chain(notebook: bool) -> str:
    """CTEs from the panel to the repaired history ``repaired``."""
    if notebook:
        rows = """
rows0 AS (SELECT * FROM classified WHERE site_key IN (SELECT site_key FROM classified WHERE category IN ('OFF', 'RES'))),
gate AS (
  SELECT site_key FROM rows0 GROUP BY site_key
  HAVING count(*) FILTER (WHERE category = 'OFF') > 0 AND count(*) FILTER (WHERE category = 'RES') > 0
     AND coalesce(max((CAST(year AS BIGINT) * 10000000000 + src_row)) FILTER (WHERE category = 'OFF')
                  < min((CAST(year AS BIGINT) * 10000000000 + src_row)) FILTER (WHERE category = 'RES'), false)
     AND NOT bool_or(coalesce(class_group = 'V', false))),
selected AS (SELECT * FROM rows0 WHERE coalesce(borough = 'MN', false) AND site_key IN (SELECT site_key FROM gate))"""
        head = [LOTS_CTE, CHANGED_CTE, CLASSIFIED_CTE, rows]
    else:
        head = [LOTS_CTE, CHANGED_CTE, CLASSIFIED_CTE, SYA_CTE, PROFILE_CTE, SELECTED_CTE]
    tail = """
hist0 AS (
  SELECT * FROM selected
  WHERE site_key IN (SELECT site_key FROM selected WHERE category = 'RES')
    AND coalesce(class_group IN ('C', 'D', 'O', 'R'), false)),
history AS (SELECT * FROM hist0 QUALIFY row_number() OVER (PARTITION BY lot_key, year, bldg_class ORDER BY src_row) = 1),
hpts AS (
  SELECT lot_key AS pid, lon AS x, lat AS y FROM history WHERE lat IS NOT NULL AND lon IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lot_key ORDER BY year DESC, src_row) = 1),""" + _contains_ctes("hpts", "hcont") + """,
hzone AS (SELECT h.pid AS lot_key, arg_min(c.neighborhood, c.zone_id) AS neighborhood
          FROM hpts h LEFT JOIN hcont c ON h.pid = c.pid GROUP BY h.pid),
located AS (SELECT h.*, z.neighborhood FROM history h LEFT JOIN hzone z ON h.lot_key = z.lot_key),
donors AS (
  SELECT lot_key, arg_min_null(bldg_area, -CAST(year AS BIGINT) * 10000000000 + src_row) AS d_bldg,
         arg_min_null(res_area, -CAST(year AS BIGINT) * 10000000000 + src_row) AS d_res,
         arg_min_null(year, -CAST(year AS BIGINT) * 10000000000 + src_row) AS d_year
  FROM lots WHERE bldg_area > 0 GROUP BY lot_key),
repaired AS (
  SELECT l.* REPLACE (CASE WHEN l.bldg_area = 0 THEN d.d_bldg ELSE l.bldg_area END AS bldg_area,
                      CASE WHEN l.res_area = 0 THEN d.d_res ELSE l.res_area END AS res_area),
         d.d_year AS donor_year
  FROM located l LEFT JOIN donors d ON l.lot_key = d.lot_key),
listed AS (
  SELECT * FROM repaired QUALIFY row_number() OVER (PARTITION BY site_key ORDER BY year DESC, src_row) = 1),
listed_focus AS (SELECT * FROM listed WHERE neighborhood IN """ + FOCUS + """),
labels AS (SELECT site_key, address, neighborhood FROM listed),
ev_seq AS (
  SELECT *, row_number() OVER w AS rn, lag(bldg_class) OVER w AS prev_class
  FROM repaired WINDOW w AS (PARTITION BY site_key ORDER BY year, src_row)),"""
    area = (
        "arg_min_null(bldg_area, rn) FILTER (WHERE category = 'RES')"
        if notebook
        else "round_even(median(bldg_area) FILTER (WHERE category = 'RES'), 0)"
    )
    events = f"""
events AS (
  SELECT site_key, arg_min(year, rn) FILTER (WHERE category = 'RES') AS conv_year,
         arg_min_null(prev_class, rn) FILTER (WHERE category = 'RES') AS conv_from,
         arg_min_null(bldg_class, rn) FILTER (WHERE category = 'RES') AS conv_to,
         {area} AS conv_area
  FROM ev_seq GROUP BY site_key)"""
    return _with(*head, ZONES_CTE, tail + events)


def _stock(notebook: bool) -> str:
    place = "s.lat AS lat, s.lon AS lon" if notebook else "coalesce(s.lat, c.d_lat) AS lat, coalesce(s.lon, c.d_lon) AS lon"
    bldg = (
        "CASE WHEN count(bldg_area) = count(*) THEN sum(bldg_area) END"
        if notebook
        else "coalesce(sum(bldg_area), 0)"
    )
    return f""",
stock0 AS (
  SELECT * FROM (SELECT * FROM lots QUALIFY row_number() OVER (PARTITION BY lot_key ORDER BY year DESC, src_row) = 1)
  WHERE year = 2017 AND coalesce(borough = 'MN', false)),
stock1 AS (
  SELECT s.* REPLACE (CASE WHEN s.bldg_area = 0 THEN d.d_bldg ELSE s.bldg_area END AS bldg_area,
                      CASE WHEN s.res_area = 0 THEN d.d_res ELSE s.res_area END AS res_area),
         d.d_year AS donor_year
  FROM stock0 s LEFT JOIN donors d ON s.lot_key = d.lot_key),
cdon AS (
  SELECT lot_key, arg_min_null(lat, -CAST(year AS BIGINT) * 10000000000 + src_row) AS d_lat,
         arg_min_null(lon, -CAST(year AS BIGINT) * 10000000000 + src_row) AS d_lon
  FROM lots WHERE lat IS NOT NULL GROUP BY lot_key),
stock2 AS (
  SELECT s.* REPLACE ({place})
  FROM stock1 s LEFT JOIN cdon c ON s.lot_key = c.lot_key),
spts AS (SELECT lot_key AS pid, lon AS x, lat AS y FROM stock2 WHERE lat IS NOT NULL AND lon IS NOT NULL),
{_contains_ctes("spts", "scont")[1:]},
stock_located AS (
  SELECT s.*, c.zone_id, c.neighborhood FROM stock2 s LEFT JOIN scont c ON s.lot_key = c.pid),
office1 AS (
  SELECT * EXCLUDE (f) FROM (
    SELECT *, row_number() OVER (PARTITION BY site_key ORDER BY year DESC, src_row, zone_id NULLS LAST) = 1 AS f
    FROM stock_located)
  WHERE (f AND coalesce(class_group = 'O', false)) OR coalesce(bldg_class IN ('RB', 'RC', 'R5'), false)),
office2 AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY site_key ORDER BY year DESC, src_row, zone_id NULLS LAST) = 1 AS f
    FROM office1)
  WHERE f AND neighborhood IN {FOCUS}),
office_zone AS (
  SELECT neighborhood, CAST(count(*) AS BIGINT) AS n_office, {bldg} AS office_bldg_area,
         CASE WHEN count(office_area) = count(*) THEN sum(office_area) END AS office_area
  FROM office2 GROUP BY neighborhood),
conv_zone AS (
  SELECT neighborhood, CAST(count(*) AS BIGINT) AS n_converted, coalesce(sum(bldg_area), 0) AS converted_area
  FROM stock_located WHERE lot_key IN (SELECT lot_key FROM listed_focus) GROUP BY neighborhood)
"""


_SCRIPT_CHAIN = _chain(False).rstrip("\n")
_NOTEBOOK_CHAIN = _chain(True).rstrip("\n")

REPAIR_HISTORY = _SCRIPT_CHAIN + f"\nSELECT {SYA_COLS}, neighborhood, donor_year FROM repaired"

LOCATE_HISTORY = _SCRIPT_CHAIN + f"\nSELECT {SYA_COLS}, neighborhood FROM located"

CONVERTED_BUILDINGS_REPORT = _SCRIPT_CHAIN + """
SELECT site_key, address, bldg_area, neighborhood, zip_code,
       CAST(row_number() OVER (ORDER BY neighborhood, bldg_area DESC NULLS LAST, year DESC, src_row) AS INTEGER) AS rank
FROM listed_focus"""

NOTEBOOK_CONVERTED_BUILDINGS = _NOTEBOOK_CHAIN + """
SELECT site_key, address, bldg_area, neighborhood, zip_code,
       CAST(row_number() OVER (ORDER BY neighborhood, bldg_area DESC NULLS LAST, year DESC, src_row) AS INTEGER) AS rank
FROM listed_focus"""

LISTED_BY_ZONE = _SCRIPT_CHAIN + """
SELECT neighborhood, CAST(count(*) AS BIGINT) AS n_sites, coalesce(sum(bldg_area), 0) AS listed_area
FROM listed_focus GROUP BY neighborhood"""

LISTED_AREA_TOTALS = _SCRIPT_CHAIN + """
SELECT neighborhood, CAST(count(*) AS BIGINT) AS n_sites,
       CASE WHEN count(bldg_area) = count(*) THEN sum(bldg_area) END AS bldg_area_sum,
       CASE WHEN count(res_area) = count(*) THEN sum(res_area) END AS res_area_sum
FROM listed_focus GROUP BY neighborhood"""

CONVERSION_EVENTS_REPORT = _SCRIPT_CHAIN + f"""
SELECT l.address, e.site_key, e.conv_year, e.conv_from, e.conv_to, e.conv_area, l.neighborhood
FROM events e LEFT JOIN labels l ON e.site_key = l.site_key WHERE l.neighborhood IN {FOCUS}"""

HISTORY_LABELS_JOIN = _SCRIPT_CHAIN + """
SELECT e.site_key, e.conv_year, e.conv_from, e.conv_to, e.conv_area, l.address, l.neighborhood
FROM events e LEFT JOIN labels l ON e.site_key = l.site_key"""

CONVERTED_BY_YEAR_REPORT = _SCRIPT_CHAIN + f"""
SELECT e.conv_year, l.neighborhood,
       CASE WHEN count(e.conv_area) = count(*) THEN sum(e.conv_area) END AS area_converted
FROM events e LEFT JOIN labels l ON e.site_key = l.site_key
WHERE e.site_key IN (SELECT site_key FROM repaired WHERE neighborhood IN {FOCUS})
GROUP BY e.conv_year, l.neighborhood"""

NOTEBOOK_CONVERSION_EVENTS = _NOTEBOOK_CHAIN + """
SELECT site_key, conv_year, conv_from, conv_to, conv_area FROM events"""

REPAIR_STOCK_COORDS = _SCRIPT_CHAIN + _stock(False) + f"SELECT {LOT_COLS}, donor_year FROM stock2"

LOCATE_STOCK = _SCRIPT_CHAIN + _stock(False) + f"SELECT {LOT_COLS}, donor_year, zone_id, neighborhood FROM stock_located"

CONVERTED_BY_ZONE = _SCRIPT_CHAIN + _stock(False) + "SELECT * FROM conv_zone"

OFFICE_BY_ZONE = _SCRIPT_CHAIN + _stock(False) + "SELECT * FROM office_zone"

CONVERSION_SHARE_REPORT = _SCRIPT_CHAIN + _stock(False) + """
SELECT c.neighborhood, c.n_converted, c.converted_area, o.office_bldg_area, o.office_area,
       c.converted_area / nullif(o.office_bldg_area, 0) AS converted_ratio
FROM conv_zone c LEFT JOIN office_zone o ON c.neighborhood IS NOT DISTINCT FROM o.neighborhood"""

NOTEBOOK_CONVERSION_SHARE = _NOTEBOOK_CHAIN + _stock(True) + """
, num AS (
  SELECT neighborhood, CAST(count(*) AS BIGINT) AS n_converted,
         CASE WHEN count(res_area) = count(*) THEN sum(res_area) END AS converted_area
  FROM listed_focus GROUP BY neighborhood)
SELECT c.neighborhood, c.n_converted, c.converted_area, o.office_bldg_area, o.office_area,
       c.converted_area / nullif(o.office_bldg_area, 0) AS converted_ratio
FROM num c LEFT JOIN office_zone o ON c.neighborhood IS NOT DISTINCT FROM o.neighborhood"""

_PANEL_ZONES = _with(LOTS_CTE, ZONES_CTE)

LOTS_IN_ZONES = _PANEL_ZONES.rstrip("\n") + """,
pts AS (SELECT src_row AS pid, lon AS x, lat AS y FROM lots WHERE lat IS NOT NULL AND lon IS NOT NULL),""" + _contains_ctes(
    "pts", "cont"
) + """
SELECT p.pid AS src_row, c.zone_id, c.neighborhood FROM pts p LEFT JOIN cont c ON p.pid = c.pid"""

_LOT_ZONE_CTE = """,
lpts AS (
  SELECT lot_key AS pid, lon AS x, lat AS y, year FROM lots WHERE lat IS NOT NULL AND lon IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lot_key ORDER BY year DESC, src_row) = 1),""" + _contains_ctes(
    "lpts", "lcont"
) + """,
lot_zone AS (
  SELECT p.pid AS lot_key, any_value(p.year) AS located_year, min(c.zone_id) AS zone_id,
         arg_min(c.neighborhood, c.zone_id) AS neighborhood
  FROM lpts p LEFT JOIN lcont c ON p.pid = c.pid GROUP BY p.pid)"""

LOT_ZONE = _PANEL_ZONES.rstrip("\n") + _LOT_ZONE_CTE + "\nSELECT * FROM lot_zone"

ZONE_USE_AREA_BY_YEAR = _PANEL_ZONES.rstrip("\n") + _LOT_ZONE_CTE + """
SELECT z.neighborhood, l.year, CAST(count(*) AS BIGINT) AS n_rows,
       coalesce(sum(l.office_area), 0) AS office_area, coalesce(sum(l.res_area), 0) AS res_area,
       coalesce(sum(l.retail_area), 0) AS retail_area, coalesce(sum(l.bldg_area), 0) AS bldg_area,
       CAST(count(*) FILTER (WHERE l.class_group = 'O') AS BIGINT) AS n_office_rows
FROM lots l LEFT JOIN lot_zone z ON l.lot_key = z.lot_key GROUP BY z.neighborhood, l.year"""

LATEST_OFFICE_TOTALS = _PANEL_ZONES.rstrip("\n") + f""",
newest AS (
  SELECT * FROM (SELECT * FROM lots QUALIFY row_number() OVER (PARTITION BY lot_key ORDER BY year DESC, src_row) = 1)
  WHERE coalesce(class_group = 'O', false) AND lat IS NOT NULL AND lon IS NOT NULL),
npts AS (SELECT lot_key AS pid, lon AS x, lat AS y FROM newest),{_contains_ctes("npts", "ncont")},
nzone AS (SELECT pid, arg_min(neighborhood, zone_id) AS neighborhood FROM ncont GROUP BY pid)
SELECT z.neighborhood, CAST(count(*) AS BIGINT) AS n_lots,
       CASE WHEN count(n.bldg_area) = count(*) THEN sum(n.bldg_area) END AS bldg_area_sum
FROM newest n JOIN nzone z ON n.lot_key = z.pid WHERE z.neighborhood IN {FOCUS} GROUP BY z.neighborhood"""

_AREAS = ["bldg_area", "com_area", "res_area", "office_area", "retail_area", "garage_area", "storage_area", "factory_area"]

QUARANTINE_BAD_LOTS = _with(LOTS_CTE) + f"""
SELECT * FROM (
  SELECT src_row, year, bbl, list_sort(list_filter([
      CASE WHEN contains(lot_key, 'NA') THEN 'no_lot_key' END,
      CASE WHEN NOT coalesce(borough IN ('MN', 'BX', 'BK', 'QN', 'SI'), false) THEN 'bad_borough' END,
      CASE WHEN bldg_class IS NULL THEN 'no_class' END,
      CASE WHEN lat IS NULL OR lon IS NULL THEN 'no_point' END,
      CASE WHEN coalesce(app_bbl <> 0, false) AND app_year IS NULL THEN 'bad_app_date' END,
      CASE WHEN {" OR ".join(f"coalesce({a} < 0, false)" for a in _AREAS)} THEN 'negative_area' END],
    lambda x: x IS NOT NULL)) AS reasons
  FROM lots)
WHERE len(reasons) > 0"""

_PROFILED = [
    ("borough", "text"), ("block", "num"), ("lot", "num"), ("bbl", "text"), ("app_bbl", "num"),
    ("app_date", "text"), ("address", "text"), ("zip_code", "text"), ("bldg_class", "text"),
    ("bldg_area", "num"), ("com_area", "num"), ("res_area", "num"), ("office_area", "num"),
    ("retail_area", "num"), ("garage_area", "num"), ("storage_area", "num"), ("factory_area", "num"),
    ("units_res", "num"), ("year_built", "num"), ("year_alter1", "num"), ("lon", "num"), ("lat", "num"),
]

PANEL_NULL_PROFILE = "\nUNION ALL\n".join(
    f"SELECT year, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n_null, "
    f"CAST(count(*) FILTER (WHERE {c} = {repr('') if kind == 'text' else 0}) AS BIGINT) AS n_zero "
    "FROM tax_lots GROUP BY year"
    for c, kind in _PROFILED
)

# ---------------------------------------------------------------- deliveries

_SNAP = RAW_COLS.replace("src_row, ", "")
_W_SNAP = ", ".join(f"w.{c.strip()}" for c in _SNAP.split(","))

MERGE_LOT_UPDATES = f"""
WITH w AS (
  SELECT * FROM lot_updates WHERE bbl IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY bbl, year ORDER BY received_at DESC, update_id) = 1),
rep AS (SELECT bbl, year, min(src_row) AS src_row FROM tax_lots WHERE bbl IS NOT NULL GROUP BY bbl, year)
SELECT t.src_row, CAST(NULL AS BIGINT) AS update_id, {", ".join(f"t.{c.strip()}" for c in _SNAP.split(","))}
FROM tax_lots t WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.bbl = t.bbl AND w.year = t.year)
UNION ALL
SELECT r.src_row, w.update_id, {_W_SNAP} FROM w LEFT JOIN rep r ON w.bbl = r.bbl AND w.year = r.year
UNION ALL
SELECT CAST(NULL AS BIGINT), min(update_id), {_SNAP} FROM lot_updates WHERE bbl IS NULL GROUP BY ALL"""

STREAM_LOT_UPDATES = f"""
SELECT update_id, received_at AT TIME ZONE 'UTC' AS received_at, {_SNAP}, n_deliveries FROM (
  SELECT *, row_number() OVER (PARTITION BY bbl, year ORDER BY received_at DESC, update_id) AS rn,
         count(*) OVER (PARTITION BY bbl, year) AS n_deliveries
  FROM lot_updates WHERE bbl IS NOT NULL)
WHERE rn = 1"""

UPDATE_ARRIVALS_BY_WEEK = """
SELECT date_trunc('week', received_at AT TIME ZONE 'UTC') AS week_start, CAST(count(*) AS BIGINT) AS n_updates,
       CAST(count(*) FILTER (WHERE year < 2018) AS BIGINT) AS n_restated,
       CAST(count(*) FILTER (WHERE year >= 2018) AS BIGINT) AS n_new_year,
       CAST(count(DISTINCT row(bbl, year)) AS BIGINT) AS n_keys
FROM lot_updates GROUP BY 1"""

# ---------------------------------------------------------------- zone layer

_ZONE_PARSE = """
WITH z0 AS (
  SELECT zone_id, json_extract_string(feature, '$.properties.neighborhood') AS neighborhood,
         json_extract_string(feature, '$.properties.borough') AS borough,
         json_extract_string(feature, '$.geometry.type') AS gtype,
         json_extract(feature, '$.geometry.coordinates') AS coords
  FROM zone_features),
z AS (
  SELECT zone_id, neighborhood, borough, gtype,
         CASE WHEN gtype = 'Polygon' AND TRY_CAST(coords AS DOUBLE[][][]) IS NOT NULL
              THEN [TRY_CAST(coords AS DOUBLE[][][])]
              WHEN gtype = 'MultiPolygon' THEN TRY_CAST(coords AS DOUBLE[][][][]) END AS parts
  FROM z0),
zv AS (
  SELECT zone_id, flatten(flatten(parts)) AS vs, flatten(parts) AS rings FROM z)"""

INGEST_ZONE_LAYER = _ZONE_PARSE + """
SELECT z.zone_id, z.neighborhood, z.borough, z.parts,
       CAST(coalesce(len(z.parts), 0) AS INTEGER) AS n_parts,
       CAST(coalesce(len(v.rings), 0) AS INTEGER) AS n_rings,
       list_min(list_transform(v.vs, lambda p: p[1])) AS min_lon,
       list_min(list_transform(v.vs, lambda p: p[2])) AS min_lat,
       list_max(list_transform(v.vs, lambda p: p[1])) AS max_lon,
       list_max(list_transform(v.vs, lambda p: p[2])) AS max_lat
FROM z JOIN zv v ON z.zone_id = v.zone_id"""

ZONE_LAYER_CHECKS = _ZONE_PARSE + """
SELECT z.zone_id, z.neighborhood, CASE WHEN z.parts IS NOT NULL THEN z.gtype END AS geometry_type,
       CAST(coalesce(len(z.parts), 0) AS INTEGER) AS n_parts,
       CAST(coalesce(len(v.rings), 0) AS INTEGER) AS n_rings,
       CAST(coalesce(len(v.vs), 0) AS INTEGER) AS n_vertices,
       list_bool_and(list_transform(v.rings, lambda r: len(r) > 0 AND r[1] = r[len(r)])) AS all_closed,
       CAST(list_min(list_transform(v.rings, lambda r: len(r))) AS INTEGER) AS min_ring_size,
       CAST(coalesce(list_sum(list_transform(z.parts, lambda p: len(p) - 1)), 0) AS INTEGER) AS n_holes
FROM z JOIN zv v ON z.zone_id = v.zone_id"""

LOT_USE_SPELLS = _with(LOTS_CTE) + f"""
, tested AS (SELECT lot_key, year, src_row, class_group,{USE_TESTS} FROM lots),
per_year AS (
  SELECT lot_key, year, arg_min_null({CATEGORY}, src_row) AS category,
         arg_min_null(class_group, src_row) AS class_group
  FROM tested GROUP BY lot_key, year),
starts AS (
  SELECT *, CASE WHEN lag(year) OVER w IS NULL OR lag(year) OVER w <> year - 1
                   OR lag(category) OVER w IS DISTINCT FROM category
                   OR lag(class_group) OVER w IS DISTINCT FROM class_group THEN 1 ELSE 0 END AS st
  FROM per_year WINDOW w AS (PARTITION BY lot_key ORDER BY year)),
numbered AS (
  SELECT *, sum(st) OVER (PARTITION BY lot_key ORDER BY year ROWS UNBOUNDED PRECEDING) AS spell FROM starts)
SELECT lot_key, CAST(spell AS INTEGER) AS spell_no, min(category) AS category, min(class_group) AS class_group,
       min(year) AS first_year, max(year) AS last_year, CAST(count(*) AS BIGINT) AS n_years
FROM numbered GROUP BY lot_key, spell"""

CONVERTED_AREA_BY_CLASS_PAIR = _SCRIPT_CHAIN + """
SELECT conv_year, conv_from, conv_to, CAST(count(*) AS BIGINT) AS n_sites,
       CASE WHEN count(conv_area) = count(*) THEN sum(conv_area) END AS area_converted,
       coalesce(sum(conv_area), 0) AS area_known
FROM events GROUP BY conv_year, conv_from, conv_to"""

# Sites the conversion-likelihood model scores: sites in office use and not
# residential in the stock year (2017), never residential before, keyed lots only.
OFFICE_SITES_SCORED = _with(LOTS_CTE) + f"""
, tested AS (SELECT site_key, year, class_group,{USE_TESTS} FROM lots WHERE lot_key NOT LIKE '%NA%'),
site_years AS (
  SELECT site_key, year, bool_or(coalesce({CATEGORY} = 'OFF', false)) AS is_office,
         bool_or(coalesce({CATEGORY} = 'RES', false)) AS is_res
  FROM tested GROUP BY site_key, year)
SELECT s.site_key FROM site_years s
WHERE s.year = 2017 AND s.is_office AND NOT s.is_res
  AND NOT EXISTS (SELECT 1 FROM site_years p WHERE p.site_key = s.site_key AND p.year < s.year AND p.is_res)"""


_METRES = """2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(c.lat - o.lat) / 2), 2)
    + cos(radians(o.lat)) * cos(radians(c.lat)) * pow(sin(radians(c.lon - o.lon) / 2), 2))))"""

NEAREST_CONVERSIONS = _SCRIPT_CHAIN + _stock(False).rstrip("\n") + f""",
places AS (
  SELECT site_key, lon, lat FROM history WHERE lat IS NOT NULL AND lon IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY site_key ORDER BY year DESC, src_row) = 1),
offices AS (
  SELECT lot_key, site_key, lon, lat FROM stock2
  WHERE lat IS NOT NULL AND lon IS NOT NULL
    AND (coalesce(substr(bldg_class, 1, 1) = 'O', false) OR coalesce(bldg_class IN ('RB', 'RC', 'R5'), false))),
pairs AS (
  SELECT o.lot_key, c.site_key, {_METRES} AS distance_m
  FROM offices o JOIN places c ON o.site_key IS DISTINCT FROM c.site_key),
nearest AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY lot_key ORDER BY distance_m, site_key) AS INTEGER) AS rank FROM pairs)
SELECT n.lot_key, n.rank, n.site_key, n.distance_m, l.address, e.conv_year, e.conv_area
FROM nearest n LEFT JOIN events e ON n.site_key = e.site_key LEFT JOIN labels l ON n.site_key = l.site_key
WHERE n.rank <= 5"""

# The figures that hold for a site in a year are looked up for each year anew.
OFFICE_AREA_ACCOUNT = _PANEL_ZONES.rstrip("\n") + """,
spts AS (
  SELECT site_key AS pid, lon AS x, lat AS y FROM lots WHERE lat IS NOT NULL AND lon IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY site_key ORDER BY year DESC, src_row) = 1),""" + _contains_ctes("spts", "scont") + """,
site_zone AS (SELECT pid AS site_key, arg_min(neighborhood, zone_id) AS neighborhood FROM scont GROUP BY pid),
lot_areas AS (
  SELECT site_key, lot_key, year, max(office_area) AS office, max(res_area) AS res FROM lots GROUP BY ALL),
complete AS (
  SELECT site_key, year, sum(office) AS office, sum(res) AS res FROM lot_areas
  GROUP BY site_key, year HAVING count(office) = count(*) AND count(res) = count(*)),
years AS (SELECT unnest(range((SELECT min(year) FROM lots), 2018)) AS year),
held AS (
  SELECT c.site_key, y.year, arg_max(c.office, c.year) AS office, arg_max(c.res, c.year) AS res
  FROM years y JOIN complete c ON c.year <= y.year GROUP BY c.site_key, y.year),
steps AS (
  SELECT n.site_key, n.year, b.site_key IS NULL AS is_new, coalesce(b.office, 0) AS before, n.office AS now, n.res > b.res AS more_res
  FROM held n LEFT JOIN held b ON b.site_key = n.site_key AND b.year = n.year - 1
  WHERE n.year > (SELECT min(year) FROM lots))
SELECT z.neighborhood, CAST(s.year AS INTEGER) AS year, sum(before) AS opening_area,
       sum(CASE WHEN is_new THEN now ELSE 0 END) AS entered_area,
       sum(CASE WHEN NOT is_new AND now > before THEN now - before ELSE 0 END) AS gained_area,
       sum(CASE WHEN NOT is_new AND now < before AND more_res THEN before - now ELSE 0 END) AS converted_area,
       sum(CASE WHEN NOT is_new AND now < before AND NOT more_res THEN before - now ELSE 0 END) AS lost_area,
       sum(now) AS closing_area
FROM steps s LEFT JOIN site_zone z ON s.site_key = z.site_key GROUP BY z.neighborhood, s.year"""


def _plain_address(x: str) -> str:
    words = f"string_split(trim(regexp_replace(upper({x}), ' +', ' ', 'g')), ' ')"
    long = "CASE w WHEN 'ST' THEN 'STREET' WHEN 'AVE' THEN 'AVENUE' WHEN 'W' THEN 'WEST' WHEN 'E' THEN 'EAST' ELSE w END"
    return f"nullif(array_to_string(list_transform({words}, lambda w: {long}), ' '), '')"


_PERMITS_CTE = f""",
panel_sites AS (SELECT DISTINCT site_key FROM lots WHERE NOT contains(site_key, 'NA')),
panel_places AS (
  SELECT {_plain_address('address')} AS place, zip_code, min(site_key) AS site_key, count(DISTINCT site_key) AS n
  FROM lots WHERE NOT contains(site_key, 'NA') AND trim(zip_code) <> '' GROUP BY ALL),
permits AS (SELECT *, {PARENT_KEY.replace('app_bbl', 'bbl')} AS own_key, {_plain_address('address')} AS place FROM building_permits),
matched AS (
  SELECT p.*, CASE WHEN s.site_key IS NOT NULL THEN s.site_key WHEN a.n = 1 THEN a.site_key END AS site_key,
         CASE WHEN s.site_key IS NOT NULL THEN 'bbl' WHEN a.n = 1 THEN 'address' WHEN a.n > 1 THEN 'ambiguous' ELSE 'none' END AS match
  FROM permits p LEFT JOIN panel_sites s ON p.own_key = s.site_key
  LEFT JOIN panel_places a ON p.place = a.place AND p.zip_code = a.zip_code)"""

MATCH_PERMITS_TO_SITES = _with(LOTS_CTE).rstrip("\n") + _PERMITS_CTE + "\nSELECT permit_id, site_key, match FROM matched"

IDENTIFY_BUILDINGS = _with(LOTS_CTE).rstrip("\n") + _PERMITS_CTE + """,
buildings AS (
  SELECT site_key, building_id,
         min(year(completed_on)) FILTER (WHERE upper(trim(work)) = 'NEW BUILDING') AS since,
         max(year(completed_on)) FILTER (WHERE upper(trim(work)) = 'DEMOLITION') AS until
  FROM matched WHERE site_key IS NOT NULL AND building_id IS NOT NULL GROUP BY ALL),
stood AS (
  SELECT l.src_row, list(b.building_id ORDER BY b.building_id) AS ids FROM lots l JOIN buildings b ON l.site_key = b.site_key
  WHERE coalesce(b.since <= l.year, true) AND coalesce(b.until >= l.year, true) GROUP BY l.src_row)
SELECT l.src_row, l.year, l.site_key, coalesce(s.ids, []) AS building_ids FROM lots l LEFT JOIN stood s ON l.src_row = s.src_row"""

CHECK_CONVERSIONS_BY_PERMITS = _SCRIPT_CHAIN + _PERMITS_CTE + """,
changes AS (
  SELECT site_key, max(year) FILTER (WHERE category = 'OFF') AS off_year, min(year) FILTER (WHERE category = 'RES') AS res_year
  FROM sya WHERE site_key IN (SELECT site_key FROM prof WHERE converted) GROUP BY site_key),
counted AS (
  SELECT c.site_key, upper(trim(m.work)) AS work, m.building_id
  FROM changes c JOIN matched m ON c.site_key = m.site_key AND year(m.completed_on) BETWEEN c.off_year AND c.res_year
  WHERE upper(trim(m.work)) IN ('ALTERATION', 'DEMOLITION', 'NEW BUILDING')),
proof AS (
  SELECT site_key, bool_or(work <> 'ALTERATION') AS rebuilt,
         list(DISTINCT building_id ORDER BY building_id) FILTER (WHERE building_id IS NOT NULL) AS ids FROM counted GROUP BY site_key)
SELECT c.site_key, c.off_year, c.res_year, CASE WHEN p.rebuilt THEN 'rebuilt' WHEN p.site_key IS NOT NULL THEN 'converted' ELSE 'unproven' END AS outcome,
       coalesce(p.ids, []) AS building_ids, c.site_key IN (SELECT site_key FROM listed_focus) AS listed
FROM changes c LEFT JOIN proof p ON c.site_key = p.site_key"""
