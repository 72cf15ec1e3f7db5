"""Reference SQL for the history, clap and account queries, in DuckDB's dialect.

Each constant is a complete query over the tables registered as views under
their own names, stating what the query returns in plain SQL; the test
suite runs them and compares with the Spark jobs.
"""

from __future__ import annotations

N_RECENT = 10

_PAYLOAD = ("l.time_stamp, l.url, l.price, l.bedrooms, l.bathrooms, l.sqft, l.year_built, "
            "l.address, l.state, l.city, l.zip, l.open_house_start, l.open_house_end, "
            "l.hoa_per_month, l.days_on_market, l.price_per_sqft")

_SEARCH_COLUMNS = ("s_id, time_stamp, submission_type, city, state, zip, price_max, price_min, "
                   "bedrooms, bathrooms, sqft, property_type, year_built_max, year_built_min, u_id")

_RECENT_CTE = f"""recent AS (
  SELECT {_SEARCH_COLUMNS},
    CAST(row_number() OVER (PARTITION BY u_id ORDER BY time_stamp DESC, s_id DESC) AS INTEGER)
      AS rank
  FROM searches WHERE u_id IS NOT NULL)"""

RECENT_SEARCHES_SQL = f"""
WITH {_RECENT_CTE}
SELECT * FROM recent WHERE rank <= {N_RECENT}
"""

REPLAYED_RESULTS_SQL = f"""
SELECT s.s_id, s.u_id, r.h_id, r.rank, {_PAYLOAD}
FROM searches s JOIN search_results r ON r.s_id = s.s_id JOIN listings l ON l.id = r.h_id
WHERE s.u_id IS NOT NULL
"""

RECENT_SEARCH_LISTINGS_SQL = f"""
WITH {_RECENT_CTE}
SELECT s.u_id, s.rank AS search_rank, s.s_id, s.time_stamp AS searched_at, r.rank, r.h_id,
  l.price, l.address, l.city, l.state, l.zip, l.url
FROM recent s JOIN search_results r ON r.s_id = s.s_id JOIN listings l ON l.id = r.h_id
WHERE s.rank <= {N_RECENT}
"""

_CLAPS_CTE = """raw_claps AS (
  SELECT DISTINCT ON (event_id) event_id, ts, user_id,
    coalesce(json_valid(body), false) AS valid_json,
    CASE WHEN coalesce(json_valid(body), false) THEN body ELSE 'null' END AS body
  FROM clap_events),
typed_claps AS (
  SELECT event_id, ts, user_id,
    valid_json AND json_type(body) = 'OBJECT' AND json_type(body, '$.claps') IS NOT NULL AS valid,
    json_type(body, '$.claps') AS t, json_extract_string(body, '$.claps') AS s,
    body
  FROM raw_claps),
parsed_claps AS (
  SELECT event_id, ts, user_id, valid,
    CASE WHEN NOT valid THEN NULL
      WHEN t = 'NULL' THEN 0
      WHEN t = 'BOOLEAN' THEN CASE WHEN s = 'true' THEN 1 ELSE 0 END
      WHEN t IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')
        THEN CASE WHEN CAST(s AS DOUBLE) = 0 THEN 0 ELSE 1 END
      WHEN t = 'VARCHAR' THEN CASE WHEN s = '' THEN 0 ELSE 1 END
      WHEN t = 'ARRAY' THEN CASE WHEN json_array_length(body, '$.claps') = 0 THEN 0 ELSE 1 END
      WHEN t = 'OBJECT' THEN CASE WHEN len(json_keys(body, '$.claps')) = 0 THEN 0 ELSE 1 END
      ELSE 1 END AS clap
  FROM typed_claps),
clap_firsts AS (
  SELECT user_id, clap,
    row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id) AS pos
  FROM parsed_claps WHERE valid AND user_id IS NOT NULL),
clap_aggs AS (
  SELECT user_id, sum(clap) AS clap_sum, max(CASE WHEN pos = 1 THEN clap END) AS first_clap,
    count(*) AS clap_posts
  FROM clap_firsts GROUP BY user_id)"""

PARSED_CLAPS_SQL = f"""
WITH {_CLAPS_CTE}
SELECT event_id, ts, user_id, valid, CAST(clap AS INTEGER) AS clap FROM parsed_claps
"""

CLAP_TOTAL_SQL = f"""
WITH {_CLAPS_CTE}
SELECT CAST(coalesce(sum(clap), 0) AS BIGINT) AS total_claps FROM parsed_claps WHERE valid
"""

_COUNTER = """CASE WHEN coalesce(a.clap_posts, 0) = 0 THEN u.claps
      WHEN u.claps IS NOT NULL THEN u.claps + a.clap_sum
      ELSE 1 + a.clap_sum - a.first_clap END"""

USER_CLAP_COUNTERS_SQL = f"""
WITH {_CLAPS_CTE}
SELECT u.user_id, CAST({_COUNTER} AS BIGINT) AS claps
FROM users u LEFT JOIN clap_aggs a USING (user_id)
"""

_ACCOUNTS_CTE = """events AS (SELECT DISTINCT ON (event_id) * FROM account_events),
regs AS (SELECT * FROM events WHERE kind = 'register'),
reg_order AS (
  SELECT event_id,
    row_number() OVER (PARTITION BY email ORDER BY ts, event_id) AS pos
  FROM regs WHERE email IS NOT NULL AND email <> ''),
decisions AS (
  SELECT r.event_id, r.user_id, r.email, CASE
      WHEN r.email IS NULL OR r.email = '' THEN 'Username is required.'
      WHEN r.email IN (SELECT email FROM users WHERE email IS NOT NULL) THEN 'User already exists.'
      WHEN o.pos = 1 THEN NULL
      ELSE 'User already exists.' END AS error
  FROM regs r LEFT JOIN reg_order o USING (event_id)),
accounts AS (
  SELECT user_id, email, login_count, claps FROM users
  UNION ALL
  SELECT user_id, email, 1, CAST(NULL AS BIGINT) FROM decisions WHERE error IS NULL),
logins AS (
  SELECT user_id, count(*) AS n FROM events
  WHERE kind = 'login' AND user_id IS NOT NULL AND succeeded GROUP BY user_id),
updates AS (
  SELECT user_id, email, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC)
    AS pos
  FROM events WHERE kind = 'update' AND user_id IS NOT NULL AND email IS NOT NULL AND email <> ''),
latest AS (SELECT user_id, email FROM updates WHERE pos = 1)"""

REGISTRATION_DECISIONS_SQL = f"""
WITH {_ACCOUNTS_CTE}
SELECT event_id, user_id, email, error FROM decisions
"""

LOGIN_COUNTS_SQL = f"""
WITH {_ACCOUNTS_CTE}
SELECT a.user_id, CAST(a.login_count + coalesce(g.n, 0) AS BIGINT) AS login_count
FROM accounts a LEFT JOIN logins g USING (user_id)
"""

UPDATED_EMAILS_SQL = f"""
WITH {_ACCOUNTS_CTE}
SELECT u.user_id, coalesce(t.email, u.email) AS email
FROM users u LEFT JOIN latest t USING (user_id)
"""

RESOLVED_LOGINS_SQL = """
WITH events AS (SELECT DISTINCT ON (event_id) * FROM account_events),
by_name AS (SELECT email, min(user_id) AS resolved_user_id FROM users
            WHERE email IS NOT NULL GROUP BY email)
SELECT e.event_id, e.email, b.resolved_user_id
FROM events e LEFT JOIN by_name b ON b.email = e.email
WHERE e.kind = 'login'
"""

EVENT_MESSAGES_SQL = f"""
WITH {_ACCOUNTS_CTE}
SELECT e.event_id, e.kind, CASE
    WHEN e.kind = 'register' THEN d.error
    WHEN e.kind = 'login' AND e.user_id IS NULL THEN 'Incorrect username.'
    WHEN e.kind = 'login' AND NOT coalesce(e.succeeded, false) THEN 'Incorrect password.'
  END AS error
FROM events e LEFT JOIN decisions d USING (event_id)
"""

USERS_SNAPSHOT_SQL = f"""
WITH {_ACCOUNTS_CTE}, {_CLAPS_CTE}
SELECT u.user_id, coalesce(t.email, u.email) AS email,
  CAST(u.login_count + coalesce(g.n, 0) AS BIGINT) AS login_count,
  CAST({_COUNTER} AS BIGINT) AS claps
FROM accounts u LEFT JOIN latest t USING (user_id) LEFT JOIN logins g USING (user_id)
  LEFT JOIN clap_aggs a USING (user_id)
"""

STALE_PRICES_SQL = f"""
WITH {_RECENT_CTE},
shown AS (
  SELECT s.u_id, s.s_id, s.time_stamp AS searched_at, r.rank, r.h_id, l.price AS price_now
  FROM recent s JOIN search_results r ON r.s_id = s.s_id JOIN listings l ON l.id = r.h_id
  WHERE s.rank <= {N_RECENT}),
dated AS (
  SELECT u_id, s_id, searched_at, rank, h_id,
    CASE
      WHEN EXISTS (SELECT * FROM price_changes c WHERE c.listing_id = h_id AND c.changed_at <= searched_at)
        THEN (SELECT new_price FROM price_changes c WHERE c.listing_id = h_id AND c.changed_at <= searched_at
              ORDER BY changed_at DESC LIMIT 1)
      WHEN EXISTS (SELECT * FROM price_changes c WHERE c.listing_id = h_id)
        THEN (SELECT old_price FROM price_changes c WHERE c.listing_id = h_id ORDER BY changed_at LIMIT 1)
      ELSE price_now END AS price_then,
    price_now,
    (SELECT max(changed_at) FROM price_changes c WHERE c.listing_id = h_id AND c.changed_at > searched_at)
      AS last_changed_at
  FROM shown)
SELECT * FROM dated WHERE price_then IS DISTINCT FROM price_now
"""
