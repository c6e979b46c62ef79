"""Reference DuckDB SQL for the expected output of the ``geo`` jobs, where expressible in SQL."""

_PLACE_COLUMNS = "city, state_province, country_region"

_PLACES = f"""(
    SELECT DISTINCT {_PLACE_COLUMNS} FROM resellers
    WHERE city IS NOT NULL AND state_province IS NOT NULL AND country_region IS NOT NULL)"""

_GAZETTEER_ENTRIES = """(
    SELECT place_id, city AS matched_city, latitude, longitude, importance,
        lower(trim(city, ' ')) AS folded_city, lower(trim(state_province, ' ')) AS folded_state,
        lower(trim(country, ' ')) AS folded_country
    FROM gazetteer WHERE latitude IS NOT NULL AND longitude IS NOT NULL)"""

_SAME_STATE = """folded_state = lower(trim(state_province, ' '))
    AND folded_country = lower(trim(country_region, ' '))"""

_RINGS = """(
    SELECT *, '((' || array_to_string(
        [printf('%.7f %.7f', p.lon, p.lat) FOR p IN ring], ', ') || '))' AS body
    FROM (
        SELECT *, points[1] <> points[-1] AS was_open,
            if(was_open, list_append(points, points[1]), points) AS ring
        FROM (
            SELECT *, [p FOR p IN member.points IF p.lon + p.lat IS NOT NULL] AS points
            FROM (
                SELECT * EXCLUDE members, unnest(members) AS member,
                    (generate_subscripts(members, 1) - 1)::INT AS member_position
                FROM map_relations)
            WHERE member.member_type = 'way' AND member.member_role = 'outer')
        WHERE len(list_distinct(points)) >= 3))"""

_BOUNDARY_MATCHES_PLACE = """tags['boundary'] = 'administrative' AND area_admin_level = 4
    AND tags['name'] = city AND area_name = state_province AND country = country_region"""

_POSTAL_CODE = """CASE
    WHEN country = 'United States' THEN split_part(tags['addr:postcode'], '-', 1)
    WHEN country IN ('Canada', 'United Kingdom') THEN upper(replace(tags['addr:postcode'], ' ', ''))
    ELSE tags['addr:postcode'] END"""

_ADDRESSES = f"""(
    SELECT node_id, tags['addr:city'] AS city, area_name AS state_province,
        country AS country_region, {_POSTAL_CODE} AS postal_code
    FROM address_nodes WHERE area_admin_level = 4 AND tags['addr:postcode'] IS NOT NULL)"""

PENDING_LOCATIONS = f"""
SELECT 1 AS pass_no, {_PLACE_COLUMNS}, count(DISTINCT reseller_key) AS pending_resellers
FROM resellers WHERE latitude IS NULL OR longitude IS NULL OR city_shape IS NULL GROUP BY ALL
UNION ALL
SELECT 2, {_PLACE_COLUMNS}, count(DISTINCT reseller_key)
FROM resellers WHERE city_shape IS NULL GROUP BY ALL"""

GEOCODE_LOCATIONS = f"""
SELECT {_PLACE_COLUMNS}, place_id, latitude, longitude,
    count(place_id) OVER (PARTITION BY {_PLACE_COLUMNS}) AS candidate_count
FROM {_PLACES} LEFT JOIN {_GAZETTEER_ENTRIES} ON folded_city = lower(trim(city, ' ')) AND {_SAME_STATE}
QUALIFY row_number() OVER (
    PARTITION BY {_PLACE_COLUMNS} ORDER BY importance DESC NULLS LAST, place_id DESC) = 1"""


def _encode_single_byte(expr: str) -> str:
    """Return SQL that encodes each character of ``expr`` as its index in ``alphabet``.

    DuckDB computes edit distance over bytes, so both strings are re-encoded using their combined
    alphabet to make each character a single byte.
    """
    encoded_chars = (
        f"[chr(list_position(alphabet, c)) FOR c IN split({expr}, '') IF c <> '']"
    )
    return f"coalesce(array_to_string({encoded_chars}, ''), '')"


GEOCODE_MISSPELT_PLACES = f"""
WITH missed AS (
    SELECT {_PLACE_COLUMNS} FROM ({GEOCODE_LOCATIONS}) WHERE candidate_count = 0
), compared AS (
    SELECT *,
        levenshtein({_encode_single_byte("asked")}, {_encode_single_byte("folded_city")})::INT AS edit_count
    FROM (
        SELECT *, lower(trim(city, ' ')) AS asked,
            list_distinct(split(asked || folded_city, '')) AS alphabet
        FROM missed JOIN {_GAZETTEER_ENTRIES} ON {_SAME_STATE} AND folded_city IS NOT NULL)
)
SELECT {_PLACE_COLUMNS}, place_id, matched_city, edit_count, latitude, longitude
FROM missed LEFT JOIN (FROM compared WHERE edit_count <= 2) USING ({_PLACE_COLUMNS})
QUALIFY row_number() OVER (
    PARTITION BY {_PLACE_COLUMNS} ORDER BY edit_count, importance DESC NULLS LAST, place_id DESC) = 1"""

ENTERED_COORDINATE_OFFSETS = f"""
SELECT DISTINCT reseller_key, place_id, 2 * 6371 * asin(sqrt(
    sin(radians(r.latitude - g.latitude) / 2) ^ 2
    + cos(radians(r.latitude)) * cos(radians(g.latitude))
        * sin(radians(r.longitude - g.longitude) / 2) ^ 2)) AS distance_km
FROM resellers r JOIN ({GEOCODE_LOCATIONS}) g USING ({_PLACE_COLUMNS}) WHERE distance_km IS NOT NULL"""

OUTER_RINGS = f"""
SELECT relation_id, member_position, was_open, len(ring)::INT AS point_count,
    'POLYGON' || body AS ring_wkt
FROM {_RINGS}"""

CITY_BOUNDARIES = f"""
SELECT {_PLACE_COLUMNS}, relation_id FROM {_PLACES} JOIN map_relations ON {_BOUNDARY_MATCHES_PLACE}"""

SHAPES_TO_WKT = (
    f"SELECT * FROM ({CITY_BOUNDARIES}) JOIN ({OUTER_RINGS}) USING (relation_id)"
)

COLLECT_MULTIPOLYGON = f"""
SELECT {_PLACE_COLUMNS}, count(*) AS ring_count,
    'MULTIPOLYGON(' || string_agg(body, ', ' ORDER BY relation_id, member_position) || ')'
        AS city_shape
FROM {_PLACES} JOIN {_RINGS} ON {_BOUNDARY_MATCHES_PLACE} GROUP BY ALL"""

POINT_FALLBACK = f"""
SELECT {_PLACE_COLUMNS}, latitude, longitude,
    coalesce(city_shape, printf('POINT(%.7f %.7f)', longitude, latitude)) AS city_shape
FROM ({GEOCODE_LOCATIONS}) LEFT JOIN ({COLLECT_MULTIPOLYGON}) USING ({_PLACE_COLUMNS})"""

NORMALIZE_POSTAL_CODES = f"""
SELECT DISTINCT node_id, country, tags['addr:postcode'] AS raw_code, {_POSTAL_CODE} AS postal_code
FROM address_nodes WHERE raw_code IS NOT NULL"""

CITY_POSTAL_CODES = f"""
SELECT {_PLACE_COLUMNS},
    coalesce(string_agg(DISTINCT postal_code, '|' ORDER BY postal_code), '') AS postal_codes,
    count(DISTINCT postal_code) AS code_count, count(DISTINCT node_id) AS node_count
FROM {_PLACES} LEFT JOIN {_ADDRESSES} USING ({_PLACE_COLUMNS}) GROUP BY ALL"""

STRAY_POSTAL_CODES = f"""
WITH used AS (
    SELECT {_PLACE_COLUMNS}, postal_code, count(DISTINCT node_id) AS node_count
    FROM {_ADDRESSES} WHERE city IS NOT NULL AND state_province IS NOT NULL GROUP BY ALL
), owned AS (
    SELECT *, first(city) OVER code AS main_city,
        first(state_province) OVER code AS main_state_province,
        first(node_count) OVER code AS main_node_count
    FROM used
    WINDOW code AS (PARTITION BY country_region, postal_code
        ORDER BY node_count DESC, city DESC, state_province DESC)
)
SELECT * FROM owned SEMI JOIN {_PLACES} USING ({_PLACE_COLUMNS})
WHERE node_count < main_node_count AND (lower(trim(city, ' ')) <> lower(trim(main_city, ' '))
    OR lower(trim(state_province, ' ')) <> lower(trim(main_state_province, ' ')))"""

POSTAL_BOUNDARIES = f"""
SELECT {_PLACE_COLUMNS}, relation_id, member_position, postal_code, 'POLYGON' || body AS ring_wkt
FROM (SELECT DISTINCT {_PLACE_COLUMNS}, postal_code FROM {_PLACES} JOIN {_ADDRESSES} USING ({_PLACE_COLUMNS}))
JOIN {_RINGS} ON country = country_region AND {_POSTAL_CODE} = postal_code
WHERE tags['addr:postcode'] IS NOT NULL"""

ENRICH_CITY_BOUNDARIES = f"""
WITH answers AS (
    SELECT * FROM ({GEOCODE_LOCATIONS})
    SEMI JOIN (FROM ({PENDING_LOCATIONS}) WHERE pass_no = 1) USING ({_PLACE_COLUMNS})
    LEFT JOIN ({COLLECT_MULTIPOLYGON}) USING ({_PLACE_COLUMNS})
)
SELECT DISTINCT reseller_key, a.latitude, a.longitude, a.city_shape, true AS updated
FROM resellers JOIN answers a USING ({_PLACE_COLUMNS})
UNION ALL
SELECT DISTINCT reseller_key, latitude, longitude, city_shape, false
FROM resellers ANTI JOIN answers USING ({_PLACE_COLUMNS})"""

_EDGES = f"""(
    SELECT relation_id, member_position, tags,
        round(a.lon * 1e7)::BIGINT AS x1, round(a.lat * 1e7)::BIGINT AS y1,
        round(b.lon * 1e7)::BIGINT AS x2, round(b.lat * 1e7)::BIGINT AS y2
    FROM (
        SELECT relation_id, member_position, tags, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
        FROM {_RINGS})
    WHERE a <> b)"""

ADDRESSES_IN_CITY_BOUNDARIES = f"""
WITH edges AS (
    SELECT *, tags['name'] AS boundary_name, min(x1) OVER ring AS west, max(x1) OVER ring AS east
    FROM {_EDGES} WHERE tags['boundary'] = 'administrative'
    WINDOW ring AS (PARTITION BY relation_id, member_position)
), nodes AS (
    SELECT DISTINCT node_id, tags['addr:city'] AS city,
        round(lon * 1e7)::BIGINT AS x, round(lat * 1e7)::BIGINT AS y
    FROM address_nodes
), inside AS (
    SELECT DISTINCT relation_id, node_id, city
    FROM (
        SELECT *, (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) AS side
        FROM nodes JOIN edges ON y BETWEEN least(y1, y2) AND greatest(y1, y2)
        WHERE x BETWEEN west AND east)
    GROUP BY relation_id, member_position, node_id, city
    HAVING bool_or(side = 0 AND x BETWEEN least(x1, x2) AND greatest(x1, x2))
        OR count(*) FILTER ((y1 > y) <> (y2 > y) AND (side > 0) = (y2 > y1)) % 2 = 1
)
SELECT relation_id, boundary_name, count(node_id) AS nodes_inside,
    count(*) FILTER (city = boundary_name) AS nodes_named_alike
FROM (SELECT DISTINCT relation_id, boundary_name FROM edges) LEFT JOIN inside USING (relation_id)
GROUP BY ALL"""

_CONNECTED_COMPONENTS_CTE = """reached (id, other) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT b, other FROM reached JOIN links ON a = id WHERE other < b
), lowest AS (
    SELECT id, min(other) AS lowest_id FROM reached GROUP BY id
)"""

POSTAL_AREA_COMPONENTS = f"""
WITH RECURSIVE edges AS (
    SELECT relation_id AS id, list_sort([[x1, y1], [x2, y2]]) AS edge
    FROM {_EDGES} WHERE tags['addr:postcode'] IS NOT NULL
), nodes AS (
    SELECT DISTINCT id FROM edges
), links AS (
    SELECT DISTINCT one.id AS a, two.id AS b FROM edges one JOIN edges two USING (edge)
    WHERE one.id <> two.id
), {_CONNECTED_COMPONENTS_CTE}
SELECT id AS relation_id, (SELECT count(*) FROM links WHERE a = id) AS neighbour_count,
    lowest_id AS component_id, count(*) OVER (PARTITION BY lowest_id) AS component_size
FROM lowest"""

RESELLER_MARKET_CLUSTERS = f"""
WITH RECURSIVE nodes AS (
    SELECT place_id AS id, radians(g.latitude) AS lat, radians(g.longitude) AS lon,
        count(DISTINCT reseller_key) AS reseller_count
    FROM ({GEOCODE_LOCATIONS}) g JOIN resellers USING ({_PLACE_COLUMNS})
    WHERE place_id IS NOT NULL GROUP BY ALL
), links AS (
    SELECT one.id AS a, two.id AS b FROM nodes one JOIN nodes two
    ON sin((one.lat - two.lat) / 2) ^ 2
        + cos(one.lat) * cos(two.lat) * sin((one.lon - two.lon) / 2) ^ 2 <= sin(15 / 6371 / 2) ^ 2
), {_CONNECTED_COMPONENTS_CTE}
SELECT id AS place_id, reseller_count, lowest_id AS market_id,
    count(*) OVER market AS market_places,
    (sum(reseller_count) OVER market)::BIGINT AS market_resellers
FROM nodes JOIN lowest USING (id) WINDOW market AS (PARTITION BY lowest_id)"""

LOCATED_RESELLERS = f"""
SELECT DISTINCT reseller_key,
    if(coordinate_source = 'gazetteer', found_latitude, latitude) AS latitude,
    if(coordinate_source = 'gazetteer', found_longitude, longitude) AS longitude,
    coordinate_source
FROM (
    SELECT r.*, g.latitude AS found_latitude, g.longitude AS found_longitude,
        CASE WHEN r.latitude IS NOT NULL AND r.longitude IS NOT NULL THEN 'entered'
            WHEN place_id IS NOT NULL THEN 'gazetteer' ELSE 'none' END AS coordinate_source
    FROM resellers r
    LEFT JOIN ({GEOCODE_LOCATIONS}) g USING (city, state_province, country_region))"""

NEAREST_RESELLER = f"""
SELECT node_id, reseller_key, 2 * 6371 * asin(sqrt(
    pow(sin(radians(latitude - lat) / 2), 2)
    + cos(radians(latitude)) * cos(radians(lat)) * pow(sin(radians(longitude - lon) / 2), 2)
)) AS distance_km
FROM (SELECT DISTINCT node_id, lat, lon FROM address_nodes)
LEFT JOIN ({LOCATED_RESELLERS}) ON lat + lon + latitude + longitude IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY distance_km, reseller_key) = 1"""
