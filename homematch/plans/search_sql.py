"""Reference SQL for the search queries, in DuckDB's dialect.

Each constant is a complete query over the tables registered as views under
their own names.  They state what each search query returns in plain SQL,
row by row, with none of the join or skew handling of the Spark plans; the
test suite runs them and compares.  Seeded hashes use MD5 in both engines,
so ties and lucky draws are recomputed exactly.
"""

from __future__ import annotations

# Seed of the reproducible draws and tie breaking, and the result count k.
SEED = 42
K = 10

_TYPE_LABEL = """CASE property_type
      WHEN 1 THEN 'Single Family Residential' WHEN 2 THEN 'Multi-Family (2-4 Unit)'
      WHEN 3 THEN 'Multi-Family (5+ Unit)' WHEN 4 THEN 'Townhouse'
      WHEN 5 THEN 'Condo/Co-op' WHEN 6 THEN 'Mobile/Manufactured Home' END"""

_CASED_RUNS = r"([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)"


def _title(expr: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all({expr}, '{_CASED_RUNS}'), "
            "lambda x: upper(substring(x, 1, 1)) || lower(substring(x, 2))), '')")


def _integral(path: str) -> str:
    t = f"json_type(body, '{path}')"
    v = f"TRY_CAST(json_extract_string(body, '{path}') AS DOUBLE)"
    return (f"({t} = 'NULL' OR {t} IN ('UBIGINT', 'BIGINT', 'HUGEINT') "
            f"OR ({t} = 'DOUBLE' AND {v} = floor({v})))")


def _number(path: str) -> str:
    t = f"json_type(body, '{path}')"
    return f"({t} IN ('NULL', 'UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE'))"


def _string(path: str) -> str:
    t = f"json_type(body, '{path}')"
    return f"({t} IN ('NULL', 'VARCHAR'))"


_FIELDS = [
    ("submission_type", "$.submission_type", _integral, "INTEGER"),
    ("property_type", "$.property_type", _integral, "INTEGER"),
    ("price_min", "$.price.min", _integral, "BIGINT"),
    ("price_max", "$.price.max", _integral, "BIGINT"),
    ("year_built_min", "$.year_built.min", _integral, "INTEGER"),
    ("year_built_max", "$.year_built.max", _integral, "INTEGER"),
    ("state", "$.location.state", _string, "VARCHAR"),
    ("city", "$.location.city", _string, "VARCHAR"),
    ("zip", "$.location.zip", _string, "VARCHAR"),
    ("bedrooms", "$.dimensions.bedrooms", _number, "DOUBLE"),
    ("bathrooms", "$.dimensions.bathrooms", _number, "DOUBLE"),
    ("sqft", "$.dimensions.sqft", _number, "DOUBLE"),
]


def _value(path: str, dtype: str) -> str:
    if dtype == "VARCHAR":
        return f"json_extract_string(body, '{path}')"
    return f"CAST(TRY_CAST(json_extract_string(body, '{path}') AS DOUBLE) AS {dtype})"


_WELL_FORMED = " AND ".join(
    ["json_type(body) = 'OBJECT'"]
    + [f"coalesce({test(path)}, false)" for _, path, test, _ in _FIELDS])

_PARSED_CTE = (
    "raw AS (SELECT DISTINCT ON (request_id) request_id, user_id, ts, "
    "coalesce(json_valid(body), false) AS valid_json, "
    "CASE WHEN coalesce(json_valid(body), false) THEN body ELSE 'null' END AS body "
    "FROM search_requests),\n"
    "flagged AS (SELECT *, valid_json AND (" + _WELL_FORMED + ") AS well_formed FROM raw),\n"
    "parsed AS (SELECT request_id, user_id, ts, well_formed, "
    + ", ".join(f"CASE WHEN well_formed THEN {_value(path, dtype)} END AS {name}"
                for name, path, _, dtype in _FIELDS)
    + " FROM flagged)")

_PREPARED_CTE = _PARSED_CTE + f""",
normalized AS (
  SELECT *, upper(nullif(state, '')) AS n_state, {_title("nullif(city, '')")} AS n_city,
    nullif(zip, '') AS n_zip, {_TYPE_LABEL} AS type_label
  FROM parsed),
validated AS (
  SELECT *, CASE
      WHEN NOT well_formed THEN 'Invalid request.'
      WHEN coalesce(state, '') = '' AND coalesce(city, '') = '' AND coalesce(zip, '') = ''
        THEN 'No location parameters found.'
      WHEN property_type IS NULL OR property_type NOT BETWEEN 1 AND 6
        OR price_min IS NULL OR price_max IS NULL
        OR year_built_min IS NULL OR year_built_max IS NULL THEN 'Invalid request.'
    END AS error
  FROM normalized),
weighted AS (
  SELECT *,
    CASE WHEN submission_type = 2 AND bedrooms = 0 THEN 0 ELSE 1 END AS w_bedrooms,
    CASE WHEN submission_type = 2 AND bathrooms = 0 THEN 0 ELSE 1 END AS w_bathrooms,
    CASE WHEN submission_type = 2 AND sqft = 0 THEN 0 ELSE 1 END AS w_sqft
  FROM validated)"""

_CANDIDATES_CTE = _PREPARED_CTE + """,
candidates AS (
  SELECT r.request_id, l.id, l.bedrooms, l.bathrooms, l.sqft, l.price, l.year_built
  FROM weighted r JOIN listings l
    ON r.error IS NULL AND l.property_type = r.type_label
   AND l.price > r.price_min AND l.price < r.price_max
   AND l.year_built >= r.year_built_min AND l.year_built <= r.year_built_max
   AND (r.n_state IS NULL OR l.state = r.n_state)
   AND (r.n_city IS NULL OR l.city = r.n_city)
   AND (r.n_zip IS NULL OR l.zip = r.n_zip)
   AND l.bedrooms IS NOT NULL AND NOT isnan(l.bedrooms)
   AND l.bathrooms IS NOT NULL AND NOT isnan(l.bathrooms)
   AND l.sqft IS NOT NULL AND NOT isnan(l.sqft)),
bounds AS (
  SELECT request_id, count(*) AS n,
    min(bedrooms) AS bedrooms_min, max(bedrooms) AS bedrooms_max,
    min(bathrooms) AS bathrooms_min, max(bathrooms) AS bathrooms_max,
    min(sqft) AS sqft_min, max(sqft) AS sqft_max
  FROM candidates GROUP BY request_id),
errors AS (
  SELECT r.*, b.n, CASE
      WHEN r.error IS NOT NULL THEN r.error
      WHEN b.n IS NULL THEN 'No homes found. Please adjust your search parameters.'
      WHEN coalesce(r.submission_type = 1, false) = false
        AND (r.bedrooms IS NULL OR r.bathrooms IS NULL OR r.sqft IS NULL)
        THEN 'Invalid request.'
    END AS final_error
  FROM weighted r LEFT JOIN bounds b USING (request_id))"""

_DRAWS_CTE = _CANDIDATES_CTE + f""",
lucky_values AS (
  SELECT r.request_id, f.feature, c.price // 10000 * 2 + (c.price % 10000 > 0)::INT AS price_band, c.year_built,
    CASE f.feature WHEN 'bedrooms' THEN c.bedrooms WHEN 'bathrooms' THEN c.bathrooms ELSE c.sqft END AS value
  FROM candidates c JOIN weighted r USING (request_id)
    CROSS JOIN (VALUES ('bedrooms'), ('bathrooms'), ('sqft')) f(feature)
  WHERE r.submission_type = 1 AND coalesce(
    CASE f.feature WHEN 'bedrooms' THEN r.bedrooms WHEN 'bathrooms' THEN r.bathrooms ELSE r.sqft END, 0) = 0),
lucky_places AS (
  SELECT request_id, feature, value,
    row_number() OVER (PARTITION BY request_id, feature ORDER BY price_band, year_built, value) - 1 AS place,
    ('0x' || substr(md5('{SEED}:' || CAST(request_id AS VARCHAR) || ':' || feature), 1, 8))::BIGINT
      % count(*) OVER (PARTITION BY request_id, feature) AS drawn
  FROM lucky_values),
draws AS (SELECT request_id, feature, value FROM lucky_places WHERE place = drawn),
scoring AS (
  SELECT e.*, b.bedrooms_min, b.bathrooms_min, b.sqft_min,
    CASE WHEN b.bedrooms_max - b.bedrooms_min = 0 THEN 1.0
         ELSE b.bedrooms_max - b.bedrooms_min END AS bedrooms_range,
    CASE WHEN b.bathrooms_max - b.bathrooms_min = 0 THEN 1.0
         ELSE b.bathrooms_max - b.bathrooms_min END AS bathrooms_range,
    CASE WHEN b.sqft_max - b.sqft_min = 0 THEN 1.0 ELSE b.sqft_max - b.sqft_min END AS sqft_range,
    CASE WHEN e.submission_type = 1 AND (e.bedrooms IS NULL OR e.bedrooms = 0)
      THEN (SELECT value FROM draws d WHERE d.request_id = e.request_id AND feature = 'bedrooms')
      ELSE e.bedrooms END AS target_bedrooms,
    CASE WHEN e.submission_type = 1 AND (e.bathrooms IS NULL OR e.bathrooms = 0)
      THEN (SELECT value FROM draws d WHERE d.request_id = e.request_id AND feature = 'bathrooms')
      ELSE e.bathrooms END AS target_bathrooms,
    CASE WHEN e.submission_type = 1 AND (e.sqft IS NULL OR e.sqft = 0)
      THEN (SELECT value FROM draws d WHERE d.request_id = e.request_id AND feature = 'sqft')
      ELSE e.sqft END AS target_sqft
  FROM errors e JOIN bounds b USING (request_id)
  WHERE e.final_error IS NULL)"""


def _distance(prefix_candidate: str = "c.", prefix_request: str = "s.") -> str:
    terms = []
    for f in ("bedrooms", "bathrooms", "sqft"):
        d = (f"(({prefix_candidate}{f} - {prefix_request}target_{f}) "
             f"/ {prefix_request}{f}_range)")
        terms.append(f"CAST({prefix_request}w_{f} AS DOUBLE) * ({d} * {d})")
    return f"sqrt({terms[0]} + {terms[1]} + {terms[2]})"


def _tie(request_expr: str, id_expr: str) -> str:
    p = 2147483647
    h = (f"((({request_expr}) % {p}) * 1103515245 + (({id_expr}) % {p}) * 1664525 "
         f"+ {SEED % p}) % {p}")
    return f"(({h}) * ({h}) + 12345) % {p}"


_SCORED_CTE = _DRAWS_CTE + f""",
distances AS (
  SELECT c.request_id, c.id, s.target_bedrooms, s.target_bathrooms, s.target_sqft,
    {_distance()} AS distance, {_tie("c.request_id", "c.id")} AS tie
  FROM candidates c JOIN scoring s USING (request_id)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY distance, tie, id) - 1 AS rank
  FROM distances),
kept AS (SELECT * FROM ranked WHERE rank < {K})"""

_PAYLOAD = ("l.time_stamp, l.url, l.price, l.bedrooms, l.bathrooms, l.sqft, l.year_built, "
            "l.address, l.state, l.city, l.zip, l.open_house_start, l.open_house_end, "
            "l.hoa_per_month, l.days_on_market, l.price_per_sqft")

LISTINGS_AS_STORED_SQL = """
SELECT id, time_stamp, url, price, bedrooms, bathrooms, sqft, year_built, address, state, city,
  zip, open_house_start, open_house_end, hoa_per_month, days_on_market, price_per_sqft,
  property_type
FROM listings
"""

LISTINGS_PRICED_BETWEEN_SQL = """
SELECT id, price FROM listings WHERE price > 100000 AND price < 400000
"""

LISTINGS_OF_TYPE_SQL = """
SELECT id, property_type FROM listings WHERE property_type = 'Single Family Residential'
"""

LISTINGS_BUILT_BETWEEN_SQL = """
SELECT id, year_built FROM listings WHERE year_built BETWEEN 1960 AND 2015
"""

LISTINGS_AT_LOCATION_SQL = """
SELECT id, state, city, zip FROM listings WHERE state = 'TX' AND city = 'Port Calder'
"""

PARSED_REQUESTS_SQL = f"""
WITH {_PARSED_CTE}
SELECT request_id, user_id, ts, well_formed, submission_type, property_type, price_min,
  price_max, year_built_min, year_built_max, state, city, zip, bedrooms, bathrooms, sqft
FROM parsed
"""

NORMALIZED_LOCATIONS_SQL = f"""
WITH {_PREPARED_CTE}
SELECT request_id, n_state AS state, n_city AS city, n_zip AS zip FROM normalized
WHERE well_formed
"""

VALIDATION_ERRORS_SQL = f"""
WITH {_PREPARED_CTE}
SELECT request_id, error FROM validated
"""

FEATURE_WEIGHTS_SQL = f"""
WITH {_PREPARED_CTE}
SELECT request_id, w_bedrooms, w_bathrooms, w_sqft FROM weighted WHERE well_formed
"""

CANDIDATE_PAIRS_SQL = f"""
WITH {_CANDIDATES_CTE}
SELECT request_id, id FROM candidates
"""

REQUESTS_WITHOUT_HOMES_SQL = f"""
WITH {_CANDIDATES_CTE}
SELECT request_id, 'No homes found. Please adjust your search parameters.' AS error
FROM weighted WHERE error IS NULL AND request_id NOT IN (SELECT request_id FROM bounds)
"""

CANDIDATE_BOUNDS_SQL = f"""
WITH {_CANDIDATES_CTE}
SELECT * FROM bounds
"""

CANDIDATE_VALUE_SHARES_SQL = f"""
WITH {_CANDIDATES_CTE},
vals AS (
  SELECT request_id, 'bedrooms' AS feature, bedrooms AS value FROM candidates
  UNION ALL SELECT request_id, 'bathrooms', bathrooms FROM candidates
  UNION ALL SELECT request_id, 'sqft', sqft FROM candidates)
SELECT v.request_id, v.feature, v.value, count(*) AS count, count(*) / max(b.n) AS share
FROM vals v JOIN bounds b USING (request_id)
GROUP BY v.request_id, v.feature, v.value
"""

FINAL_ERRORS_SQL = f"""
WITH {_CANDIDATES_CTE}
SELECT request_id, final_error AS error FROM errors
"""

LUCKY_DRAWS_SQL = f"""
WITH {_DRAWS_CTE}
SELECT request_id, feature, value FROM draws
"""

SCALED_CANDIDATES_SQL = f"""
WITH {_DRAWS_CTE},
ranges AS (
  SELECT *,
    CASE WHEN bedrooms_max - bedrooms_min = 0 THEN 1.0 ELSE bedrooms_max - bedrooms_min END AS rb,
    CASE WHEN bathrooms_max - bathrooms_min = 0 THEN 1.0 ELSE bathrooms_max - bathrooms_min END AS rba,
    CASE WHEN sqft_max - sqft_min = 0 THEN 1.0 ELSE sqft_max - sqft_min END AS rs
  FROM bounds)
SELECT c.request_id, c.id, (c.bedrooms - r.bedrooms_min) / r.rb AS bedrooms_scaled,
  (c.bathrooms - r.bathrooms_min) / r.rba AS bathrooms_scaled,
  (c.sqft - r.sqft_min) / r.rs AS sqft_scaled
FROM candidates c JOIN ranges r USING (request_id)
"""

CANDIDATE_DISTANCES_SQL = f"""
WITH {_SCORED_CTE}
SELECT request_id, id, target_bedrooms, target_bathrooms, target_sqft, distance FROM distances
"""

CANDIDATE_TIE_ORDER_SQL = f"""
WITH {_CANDIDATES_CTE}
SELECT request_id, id,
  row_number() OVER (PARTITION BY request_id ORDER BY {_tie("request_id", "id")}, id) - 1
    AS tie_order
FROM candidates
"""

RANKED_CANDIDATES_SQL = f"""
WITH {_SCORED_CTE}
SELECT request_id, CAST(rank AS INTEGER) AS rank, id, distance FROM ranked
"""

NEAREST_K_SQL = f"""
WITH {_SCORED_CTE}
SELECT request_id, CAST(rank AS INTEGER) AS rank, id, distance FROM kept
"""

PUBLIC_RESULTS_SQL = f"""
WITH {_SCORED_CTE}
SELECT k.request_id, CAST(k.rank AS INTEGER) AS rank, k.id, {_PAYLOAD}
FROM kept k JOIN listings l ON l.id = k.id
"""

MASKED_RESULTS_SQL = f"""
WITH {_SCORED_CTE}
SELECT k.request_id, CAST(k.rank AS INTEGER) AS rank, CAST(NULL AS BIGINT) AS id, {_PAYLOAD}
FROM kept k JOIN listings l ON l.id = k.id
"""

RECOMMENDATIONS_SQL = f"""
WITH {_SCORED_CTE}
SELECT k.request_id, CAST(k.rank AS INTEGER) AS rank, k.id, k.distance, k.target_bedrooms,
  k.target_bathrooms, k.target_sqft, {_PAYLOAD}
FROM kept k JOIN listings l ON l.id = k.id
"""

LOGGED_SEARCHES_SQL = f"""
WITH {_DRAWS_CTE}
SELECT request_id AS s_id, ts AS time_stamp, submission_type, city, state, zip, price_max,
  price_min, target_bedrooms AS bedrooms, target_bathrooms AS bathrooms, target_sqft AS sqft,
  property_type, year_built_max, year_built_min, user_id AS u_id
FROM scoring
"""

LOGGED_RESULTS_SQL = f"""
WITH {_SCORED_CTE}
SELECT request_id AS s_id, id AS h_id, CAST(rank AS INTEGER) AS rank FROM kept
"""

ANSWERS_SQL = f"""
WITH {_SCORED_CTE},
counts AS (SELECT request_id, count(*) AS n_results FROM kept GROUP BY request_id)
SELECT e.request_id, e.final_error AS error, CAST(coalesce(c.n_results, 0) AS INTEGER) AS n_results,
  'knn' AS model
FROM errors e LEFT JOIN counts c USING (request_id)
"""

NC_SINGLE_FAMILY_NEAREST_SQL = f"""
WITH candidates AS (
  SELECT * FROM listings
  WHERE price > 100000 AND price < 400000 AND year_built BETWEEN 1960 AND 2015
    AND property_type = 'Single Family Residential' AND state = 'NC'
    AND bedrooms IS NOT NULL AND NOT isnan(bedrooms)
    AND bathrooms IS NOT NULL AND NOT isnan(bathrooms)
    AND sqft IS NOT NULL AND NOT isnan(sqft)),
s AS (
  SELECT 3.0 AS target_bedrooms, 2.0 AS target_bathrooms, 1800.0 AS target_sqft,
    1 AS w_bedrooms, 1 AS w_bathrooms, 1 AS w_sqft,
    CASE WHEN max(bedrooms) - min(bedrooms) = 0 THEN 1.0
         ELSE max(bedrooms) - min(bedrooms) END AS bedrooms_range,
    CASE WHEN max(bathrooms) - min(bathrooms) = 0 THEN 1.0
         ELSE max(bathrooms) - min(bathrooms) END AS bathrooms_range,
    CASE WHEN max(sqft) - min(sqft) = 0 THEN 1.0 ELSE max(sqft) - min(sqft) END AS sqft_range
  FROM candidates),
ranked AS (
  SELECT c.*, {_distance()} AS distance,
    row_number() OVER (ORDER BY {_distance()}, {_tie("0", "c.id")}, c.id) - 1 AS rank
  FROM candidates c JOIN s ON TRUE)
SELECT CAST(rank AS INTEGER) AS rank, id, distance, time_stamp, url, price, bedrooms, bathrooms,
  sqft, year_built, address, state, city, zip, open_house_start, open_house_end, hoa_per_month,
  days_on_market, price_per_sqft
FROM ranked WHERE rank < {K}
"""

DEMAND_BY_LOCATION_SQL = f"""
WITH {_CANDIDATES_CTE}
SELECT n_state AS state, n_city AS city, n_zip AS zip, count(*) AS requests,
  count(*) FILTER (WHERE final_error = 'No homes found. Please adjust your search parameters.')
    AS no_homes,
  count(*) FILTER (WHERE final_error = 'No homes found. Please adjust your search parameters.')
    / count(*) AS no_homes_share
FROM errors
WHERE error IS NULL
GROUP BY n_state, n_city, n_zip
"""

LUCKY_DRAW_OUTCOMES_SQL = f"""
WITH {_DRAWS_CTE}
SELECT s.request_id,
  (SELECT count(*) FROM draws d WHERE d.request_id = s.request_id) AS drawn,
  s.target_bedrooms, s.target_bathrooms, s.target_sqft,
  count(c.id) AS exact_matches, count(c.id) > 0 AS matched
FROM scoring s LEFT JOIN candidates c
  ON c.request_id = s.request_id AND c.bedrooms = s.target_bedrooms
 AND c.bathrooms = s.target_bathrooms AND c.sqft = s.target_sqft
WHERE s.submission_type = 1
GROUP BY s.request_id, s.target_bedrooms, s.target_bathrooms, s.target_sqft
"""

HIDDEN_LISTINGS_SQL = f"""
WITH judged AS (
  SELECT id, list_filter([
      CASE WHEN price IS NULL THEN 'price' END,
      CASE WHEN bedrooms IS NULL OR isnan(bedrooms) THEN 'bedrooms' END,
      CASE WHEN bathrooms IS NULL OR isnan(bathrooms) THEN 'bathrooms' END,
      CASE WHEN sqft IS NULL OR isnan(sqft) THEN 'sqft' END,
      CASE WHEN year_built IS NULL THEN 'year_built' END,
      CASE WHEN property_type IS NULL OR property_type NOT IN (
        'Single Family Residential', 'Multi-Family (2-4 Unit)', 'Multi-Family (5+ Unit)',
        'Townhouse', 'Condo/Co-op', 'Mobile/Manufactured Home') THEN 'property_type' END
    ], lambda x: x IS NOT NULL) AS bad_fields,
    coalesce(state, '') = '' OR upper(state) <> state AS state_missed,
    coalesce(city, '') = '' OR {_title("city")} <> city AS city_missed,
    coalesce(zip, '') = '' AS zip_missed
  FROM listings)
SELECT *, len(bad_fields) > 0 OR (state_missed AND city_missed AND zip_missed) AS never_found
FROM judged WHERE len(bad_fields) > 0 OR state_missed OR city_missed OR zip_missed
"""

_SEARCH_COLUMNS = ("s_id, time_stamp, submission_type, city, state, zip, price_max, price_min, "
                   "bedrooms, bathrooms, sqft, property_type, year_built_max, year_built_min, u_id")

REFRESHED_HISTORY_SQL = f"""
WITH {_SCORED_CTE},
log AS (
  SELECT {_SEARCH_COLUMNS} FROM searches
  UNION ALL
  SELECT request_id, ts, submission_type, city, state, zip, price_max, price_min, target_bedrooms,
    target_bathrooms, target_sqft, property_type, year_built_max, year_built_min, user_id
  FROM scoring WHERE request_id NOT IN (SELECT s_id FROM searches)),
found AS (
  SELECT s_id, h_id FROM search_results
  UNION ALL
  SELECT request_id, id FROM kept WHERE request_id NOT IN (SELECT s_id FROM searches)),
recent AS (
  SELECT *, row_number() OVER (PARTITION BY u_id ORDER BY time_stamp DESC, s_id DESC) AS rank
  FROM log WHERE u_id IS NOT NULL)
SELECT {_SEARCH_COLUMNS}, CAST(rank AS INTEGER) AS rank,
  (SELECT count(*) FROM found f WHERE f.s_id = r.s_id) AS n_results
FROM recent r WHERE rank <= 10
"""

# Recent searches in the place of parsed requests. Mode 3 takes a stored 0 literally, as a
# lucky search run again does.
_LOGGED_CTE = """recent AS (
  SELECT *, row_number() OVER (PARTITION BY u_id ORDER BY time_stamp DESC, s_id DESC) AS place
  FROM searches WHERE u_id IS NOT NULL),
parsed AS (
  SELECT s_id AS request_id, u_id AS user_id, time_stamp AS ts, true AS well_formed,
    CASE submission_type WHEN 1 THEN 3 ELSE submission_type END AS submission_type,
    property_type, price_min, price_max, year_built_min, year_built_max, state, city, zip,
    bedrooms, bathrooms, sqft
  FROM recent WHERE place <= 10
    AND NOT isnan(bedrooms) AND NOT isnan(bathrooms) AND NOT isnan(sqft))"""

NEW_HOMES_SQL = f"""
WITH {_SCORED_CTE.replace(_PARSED_CTE, _LOGGED_CTE)}
SELECT s.u_id, s.s_id, s.time_stamp AS searched_at, CAST(k.rank AS INTEGER) AS rank, k.id, k.distance,
  l.price, l.address, l.city, l.state, l.zip, l.url
FROM kept k JOIN searches s ON s.s_id = k.request_id JOIN listings l ON l.id = k.id
WHERE NOT EXISTS (SELECT * FROM search_results r WHERE r.s_id = s.s_id AND r.h_id = k.id)
"""

SINGLE_FILTER_CHANGES_SQL = f"""
WITH {_CANDIDATES_CTE},
changes(adjustment) AS (VALUES ('price_min'), ('price_max'), ('year_built_min'), ('year_built_max'),
  ('property_type'), ('state'), ('city'), ('zip')),
open_requests AS (
  SELECT r.*, a.adjustment,
    (n_state IS NOT NULL)::INT + (n_city IS NOT NULL)::INT + (n_zip IS NOT NULL)::INT AS parts,
    CASE a.adjustment WHEN 'state' THEN n_state WHEN 'city' THEN n_city WHEN 'zip' THEN n_zip END AS part
  FROM weighted r CROSS JOIN changes a
  WHERE r.error IS NULL AND r.request_id NOT IN (SELECT request_id FROM bounds))
SELECT r.request_id, r.adjustment, count(*) AS homes,
  CASE r.adjustment WHEN 'price_min' THEN max(l.price) WHEN 'price_max' THEN min(l.price)
    WHEN 'year_built_min' THEN max(l.year_built) WHEN 'year_built_max' THEN min(l.year_built) END::BIGINT AS nearest
FROM open_requests r JOIN listings l
  ON l.price IS NOT NULL AND l.year_built IS NOT NULL
 AND (r.adjustment = 'price_min' OR l.price > r.price_min)
 AND (r.adjustment = 'price_max' OR l.price < r.price_max)
 AND (r.adjustment = 'year_built_min' OR l.year_built >= r.year_built_min)
 AND (r.adjustment = 'year_built_max' OR l.year_built <= r.year_built_max)
 AND (l.property_type = r.type_label OR r.adjustment = 'property_type' AND l.property_type IN (
   'Single Family Residential', 'Multi-Family (2-4 Unit)', 'Multi-Family (5+ Unit)', 'Townhouse',
   'Condo/Co-op', 'Mobile/Manufactured Home'))
 AND (r.adjustment = 'state' OR r.n_state IS NULL OR l.state = r.n_state)
 AND (r.adjustment = 'city' OR r.n_city IS NULL OR l.city = r.n_city)
 AND (r.adjustment = 'zip' OR r.n_zip IS NULL OR l.zip = r.n_zip)
 AND NOT isnan(l.bedrooms) AND NOT isnan(l.bathrooms) AND NOT isnan(l.sqft)
WHERE r.adjustment NOT IN ('state', 'city', 'zip') OR (r.part IS NOT NULL AND r.parts > 1)
GROUP BY r.request_id, r.adjustment
"""
