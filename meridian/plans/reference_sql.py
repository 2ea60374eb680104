"""Plain-SQL statements of what some jobs return, over the raw tables registered by name.

They restate the jobs' results without the engine's own code paths (no
geometry decoding, no Spark functions) and serve as independent checks; the
dialect is DuckDB's.
"""

SNAKE_CASE_COLUMNS_SQL = """
SELECT ne_id, source_file, feature_index, adm1_code, iso_3166_2, gn_id, admin, adm0_a3, name, name_en,
       type, region, geonunit, name_alt, region_cod, crs, geometry
FROM admin_areas
"""

KEEP_PRESENT_COLUMNS_SQL = """
SELECT name, pop_max, adm0_a3, adm0name, geometry FROM populated_places
"""

EXCLUDE_AND_ALIAS_GEOMETRY_SQL = """
SELECT ne_id, adm1_code, admin, name, crs, geometry AS geom FROM admin_areas
"""

# The default country is the admin value held by the most region rows (ties: smallest value).
FILTER_BY_COUNTRY_SQL = """
WITH c AS (
  SELECT admin FROM admin_areas WHERE admin IS NOT NULL
  GROUP BY admin ORDER BY count(*) DESC, admin ASC LIMIT 1)
SELECT ne_id, adm1_code, admin, name FROM admin_areas WHERE admin = (SELECT admin FROM c)
"""

HEAD_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY source_file, feature_index) AS INTEGER) AS rank,
       ne_id, source_file, feature_index, name
FROM populated_places
ORDER BY source_file, feature_index
LIMIT 200
"""

POINT_EXTENT_SQL = """
SELECT min(longitude) FILTER (WHERE isfinite(longitude)) AS min_lon,
       min(latitude) FILTER (WHERE isfinite(latitude)) AS min_lat,
       max(longitude) FILTER (WHERE isfinite(longitude)) AS max_lon,
       max(latitude) FILTER (WHERE isfinite(latitude)) AS max_lat
FROM populated_places
"""

NULL_PROFILE_SQL = """
SELECT field, nulls FROM (
  SELECT 1 AS pos, 'admin' AS field, count(*) FILTER (WHERE admin IS NULL) AS nulls FROM admin_areas
  UNION ALL SELECT 2, 'adm0_a3', count(*) FILTER (WHERE adm0_a3 IS NULL) FROM admin_areas
  UNION ALL SELECT 3, 'name', count(*) FILTER (WHERE name IS NULL) FROM admin_areas
  UNION ALL SELECT 4, 'name_en', count(*) FILTER (WHERE name_en IS NULL) FROM admin_areas
  UNION ALL SELECT 5, 'iso_3166_2', count(*) FILTER (WHERE iso_3166_2 IS NULL) FROM admin_areas
  UNION ALL SELECT 6, 'adm1_code', count(*) FILTER (WHERE adm1_code IS NULL) FROM admin_areas
  UNION ALL SELECT 7, 'gn_id', count(*) FILTER (WHERE gn_id IS NULL) FROM admin_areas
  UNION ALL SELECT 8, 'type', count(*) FILTER (WHERE type IS NULL) FROM admin_areas
  UNION ALL SELECT 9, 'region', count(*) FILTER (WHERE region IS NULL) FROM admin_areas
  UNION ALL SELECT 10, 'geonunit', count(*) FILTER (WHERE geonunit IS NULL) FROM admin_areas
) ORDER BY pos
"""

DUPLICATE_KEY_ROWS_SQL = """
SELECT 'adm1_code' AS key_used, CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS duplicate_rows
FROM (SELECT adm1_code, count(*) AS n FROM admin_areas GROUP BY adm1_code)
"""

READ_METRICS_CSV_SQL = """
SELECT source_file, line_no, adm1_code, city_count, sum_pop_max FROM region_metrics
"""

CLEAN_METRICS_SQL = """
WITH t AS (
  SELECT source_file, line_no,
         coalesce(regexp_replace(adm1_code, '^\\s+|\\s+$', '', 'g'), '') AS adm1_code,
         regexp_replace(city_count, '^\\s+|\\s+$', '', 'g') AS cc,
         regexp_replace(sum_pop_max, '^\\s+|\\s+$', '', 'g') AS sp
  FROM region_metrics),
v AS (
  SELECT source_file, line_no, adm1_code,
         CASE WHEN regexp_full_match(cc, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(cc AS DOUBLE) END AS cc,
         CASE WHEN regexp_full_match(sp, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(sp AS DOUBLE) END AS sp
  FROM t)
SELECT source_file, line_no, adm1_code,
       CASE WHEN cc IS NOT NULL AND isfinite(cc) THEN cc ELSE 0.0 END AS city_count,
       CASE WHEN sp IS NOT NULL AND isfinite(sp) THEN sp ELSE 0.0 END AS sum_pop_max
FROM v
"""

LAND_RAW_FILES_SQL = """
WITH ok AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY fetched_at, arrival_id) AS n
  FROM file_arrivals WHERE http_status = 200),
counts AS (
  SELECT path, count(*) FILTER (WHERE http_status = 200) - 1 AS skipped_arrivals,
         count(*) FILTER (WHERE http_status IS DISTINCT FROM 200) AS failed_arrivals
  FROM file_arrivals GROUP BY path)
SELECT ok.path, ok.arrival_id AS landed_arrival_id, ok.fetched_at AS landed_at, ok.size_bytes, ok.content_sha256,
       ok.size_bytes / 1048576.0 AS size_mb, counts.skipped_arrivals, counts.failed_arrivals
FROM ok JOIN counts USING (path) WHERE ok.n = 1
"""

DEDUPE_REPEATED_ROWS_SQL = """
SELECT ne_id, source_file, feature_index, name, count(*) AS copies
FROM populated_places
GROUP BY ne_id, source_file, feature_index, name, featurecla, adm0name, adm0_a3, sov_a3, pop_max, pop_min,
         scalerank, longitude, latitude, crs, geometry
"""

# Point-in-region pairs restated in SQL: places decoded from WKB text, regions'
# ring edges unnested from the GeoJSON coordinates, and the even-odd crossing
# count plus the on-edge test evaluated per (place row, region row).
_PAIRS_CTE = """
WITH pts AS (
  SELECT row_number() OVER () AS pid, ne_id, name, adm0name, adm0_a3, pop_max, crs,
         st_astext(st_geomfromwkb(geometry)) AS t
  FROM populated_places WHERE geometry IS NOT NULL),
pxy AS (
  SELECT pid, ne_id, name, adm0name, adm0_a3, pop_max, crs,
         TRY_CAST(regexp_extract(t, '^POINT \\(([^ ]+) ([^ )]+)\\)$', 1) AS DOUBLE) AS x0,
         TRY_CAST(regexp_extract(t, '^POINT \\(([^ ]+) ([^ )]+)\\)$', 2) AS DOUBLE) AS y0
  FROM pts WHERE t LIKE 'POINT (%'),
places AS (
  SELECT pid, ne_id, name, adm0name, adm0_a3, pop_max,
         CASE WHEN crs = 'EPSG:3857' THEN degrees(x0 / 6378137.0) ELSE x0 END AS px,
         CASE WHEN crs = 'EPSG:3857' THEN degrees(2 * atan(exp(y0 / 6378137.0)) - pi() / 2) ELSE y0 END AS py
  FROM pxy WHERE isfinite(x0) AND isfinite(y0)),
regs AS (
  SELECT row_number() OVER () AS rid, ne_id, admin, name AS admin1_name, adm1_code, crs,
         json_extract_string(geometry, '$.type') AS kind, geometry AS g
  FROM admin_areas WHERE geometry IS NOT NULL),
rings AS (
  SELECT rid, crs, unnest(CASE WHEN kind = 'Polygon' THEN TRY_CAST(json_extract(g, '$.coordinates') AS DOUBLE[][][])
                              WHEN kind = 'MultiPolygon' THEN flatten(TRY_CAST(json_extract(g, '$.coordinates') AS DOUBLE[][][][]))
                              ELSE [] END) AS ring
  FROM regs),
closed AS (
  SELECT rid, crs, CASE WHEN len(ring) > 0 AND (ring[1][1] <> ring[len(ring)][1] OR ring[1][2] <> ring[len(ring)][2])
                        THEN list_append(ring, ring[1]) ELSE ring END AS ring
  FROM rings),
raw_edges AS (
  SELECT rid, crs, ring[i][1] AS x1, ring[i][2] AS y1, ring[i + 1][1] AS x2, ring[i + 1][2] AS y2, true AS areal
  FROM closed, range(1, len(closed.ring)) AS r(i)
  UNION ALL
  SELECT rid, crs, c[1], c[2], c[1], c[2], false
  FROM (SELECT rid, crs, TRY_CAST(json_extract(g, '$.coordinates') AS DOUBLE[]) AS c FROM regs WHERE kind = 'Point')
  WHERE len(c) >= 2),
edges AS (
  SELECT rid, areal,
         CASE WHEN crs = 'EPSG:3857' THEN degrees(x1 / 6378137.0) ELSE x1 END AS x1,
         CASE WHEN crs = 'EPSG:3857' THEN degrees(2 * atan(exp(y1 / 6378137.0)) - pi() / 2) ELSE y1 END AS y1,
         CASE WHEN crs = 'EPSG:3857' THEN degrees(x2 / 6378137.0) ELSE x2 END AS x2,
         CASE WHEN crs = 'EPSG:3857' THEN degrees(2 * atan(exp(y2 / 6378137.0)) - pi() / 2) ELSE y2 END AS y2
  FROM raw_edges),
tests AS (
  SELECT p.pid, e.rid,
         (e.x2 - e.x1) * (p.py - e.y1) - (e.y2 - e.y1) * (p.px - e.x1) AS c, e.*, p.px, p.py
  FROM places p JOIN edges e ON p.py >= least(e.y1, e.y2) AND p.py <= greatest(e.y1, e.y2)),
hits AS (
  SELECT pid, rid,
         bool_or(c = 0 AND px >= least(x1, x2) AND px <= greatest(x1, x2)) AS on_edge,
         count(*) FILTER (WHERE areal AND ((y1 > py) <> (y2 > py)) AND ((c > 0 AND y2 > y1) OR (c < 0 AND y2 < y1))) AS crossings
  FROM tests GROUP BY pid, rid),
pairs AS (
  SELECT p.ne_id AS place_ne_id, p.name AS place_name, p.adm0name, p.adm0_a3, p.pop_max,
         r.ne_id AS region_ne_id, r.admin, r.admin1_name, r.adm1_code
  FROM hits h JOIN places p USING (pid) JOIN regs r USING (rid)
  WHERE h.on_edge OR h.crossings % 2 = 1)
"""

SPATIAL_JOIN_PAIRS_SQL = _PAIRS_CTE + """
SELECT * FROM pairs
"""

REGION_ROLLUP_SQL = _PAIRS_CTE + """
SELECT admin AS admin_country, admin1_name, adm1_code, count(*) AS city_count,
       CAST(round(sum(coalesce(pop_max, 0))) AS DOUBLE) AS sum_pop_max
FROM pairs GROUP BY admin, admin1_name, adm1_code
"""

TOP_REGIONS_SQL = REGION_ROLLUP_SQL + """
ORDER BY city_count DESC, sum_pop_max DESC, adm1_code ASC NULLS LAST, admin_country ASC NULLS LAST,
         admin1_name ASC NULLS LAST
LIMIT 50
"""

COUNTRY_ROLLUP_SQL = _PAIRS_CTE + """
SELECT admin AS admin_country, count(*) AS city_count, CAST(sum(coalesce(pop_max, 0)) AS DOUBLE) AS sum_pop_max,
       count(DISTINCT adm1_code) AS regions
FROM pairs GROUP BY admin
"""
