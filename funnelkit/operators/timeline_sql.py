"""Reference SQL (DuckDB dialect) for the time-resolved queries of the upsell-screen test.

Sessions and page paths are computed here with plain per-user windows over each user's whole
stream, the direct definition that the bucketed Spark operators must reproduce.
"""

from __future__ import annotations

from funnelkit.operators.funnel_sql import EXPERIMENT_COHORT_SQL, RESOLVED_EVENTS_SQL

_COHORT_UNITS = f"(SELECT DISTINCT unit_id, variant FROM ({EXPERIMENT_COHORT_SQL}) q)"

# Own-variant qualifying views and accepting clicks of cohort users, at event level.
_OWN_EVENTS = f"""(
  SELECT b.unit_id, b.variant, r.event_at,
         (r.product_year = 2024 AND (r.event_name IS NULL OR r.event_name IN ('', 'screen:viewed'))) AS is_view,
         (r.event_name = 'screen:engaged' AND EXISTS (
            SELECT 1 FROM offer_rules o WHERE o.variant_id = v.variant_id AND o.action = r.action)) AS is_click
  FROM {_COHORT_UNITS} b
  JOIN ({RESOLVED_EVENTS_SQL}) r ON r.unit_id = b.unit_id
  JOIN experiment_variants v ON v.page = r.page AND v.experiment_id = 52113 AND v.variant_name = b.variant
  WHERE CAST(r.event_at AS DATE) >= DATE '2025-03-03'
)"""

DAILY_FUNNEL_TREND_SQL = f"""
SELECT variant, CAST(event_at AS DATE) AS day,
       COUNT(DISTINCT CASE WHEN is_view THEN unit_id END) AS viewers,
       COUNT(DISTINCT CASE WHEN is_click THEN unit_id END) AS clickers
FROM {_OWN_EVENTS} e
WHERE is_view OR is_click
GROUP BY 1, 2
"""

CUMULATIVE_VIEWERS_SQL = f"""
WITH firsts AS (
  SELECT unit_id, variant, MIN(CAST(event_at AS DATE)) AS first_day FROM {_OWN_EVENTS} e
  WHERE is_view GROUP BY 1, 2
), sizes AS (
  SELECT variant, COUNT(*) AS users FROM {_COHORT_UNITS} u GROUP BY variant
), days AS (
  SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2025-03-03', DATE '2025-04-14', INTERVAL 1 DAY) t(d)
)
SELECT s.variant, d.day,
       (SELECT COUNT(*) FROM firsts f WHERE f.variant = s.variant AND f.first_day <= d.day) AS reached,
       CAST((SELECT COUNT(*) FROM firsts f WHERE f.variant = s.variant AND f.first_day <= d.day) AS DOUBLE) / s.users
         AS share
FROM sizes s, days d
"""

TIME_TO_CONFIRM_SQL = f"""
WITH firsts AS (
  SELECT unit_id, variant, MIN(event_at) AS first_view_at FROM {_OWN_EVENTS} e WHERE is_view GROUP BY 1, 2
), clicks AS (
  SELECT f.unit_id, f.variant, f.first_view_at, MIN(e.event_at) AS first_click_at
  FROM firsts f
  LEFT JOIN {_OWN_EVENTS} e
    ON e.unit_id = f.unit_id AND e.variant = f.variant AND e.is_click AND e.event_at >= f.first_view_at
  GROUP BY 1, 2, 3
)
SELECT unit_id, variant, first_view_at, first_click_at,
       CAST(floor(epoch_us(first_click_at - first_view_at) / 1000000) AS BIGINT) AS seconds
FROM clicks
"""

FIRST_TOUCH_PAGE_SQL = f"""
SELECT unit_id, event_at AS first_at, page AS first_page
FROM (
  SELECT r.unit_id, r.event_at, r.page,
         ROW_NUMBER() OVER (PARTITION BY r.unit_id
                            ORDER BY r.event_at, r.event_id, r.page IS NULL, r.page) AS rn
  FROM ({RESOLVED_EVENTS_SQL}) r
  WHERE r.event_at IS NOT NULL AND r.unit_id IN (SELECT unit_id FROM ({EXPERIMENT_COHORT_SQL}) q)
) t
WHERE rn = 1
"""

_SESSION_ROWS = f"""(
  SELECT unit_id, event_id, event_at, page,
         SUM(CASE WHEN prev IS NULL OR event_at > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
           OVER (PARTITION BY unit_id ORDER BY event_at, event_id ROWS UNBOUNDED PRECEDING) AS session_no
  FROM (
    SELECT unit_id, event_id, event_at, page,
           LAG(event_at) OVER (PARTITION BY unit_id ORDER BY event_at, event_id) AS prev
    FROM ({RESOLVED_EVENTS_SQL}) r
    WHERE event_at IS NOT NULL
  ) x
)"""

SESSIONIZE_CLICKS_SQL = f"""
SELECT unit_id, MIN(event_at) AS session_start, MAX(event_at) AS session_end, COUNT(*) AS events,
       SUM(CASE WHEN page IN (SELECT page FROM experiment_variants) THEN 1 ELSE 0 END) AS offer_events,
       COUNT(DISTINCT page) AS pages
FROM {_SESSION_ROWS} s
GROUP BY unit_id, session_no
"""

PAGE_PATHS_TOP_SQL = f"""
WITH pages AS (
  SELECT unit_id, session_no, event_at, event_id, page,
         LAG(page) OVER (PARTITION BY unit_id, session_no ORDER BY event_at, event_id) AS prev_page
  FROM {_SESSION_ROWS} s
  WHERE page IS NOT NULL
), steps AS (
  SELECT unit_id, session_no, event_at, event_id, page FROM pages
  WHERE prev_page IS NULL OR prev_page <> page
), paths AS (
  SELECT page AS page_1,
         LEAD(page, 1) OVER (PARTITION BY unit_id, session_no ORDER BY event_at, event_id) AS page_2,
         LEAD(page, 2) OVER (PARTITION BY unit_id, session_no ORDER BY event_at, event_id) AS page_3
  FROM steps
), counted AS (
  SELECT page_1, page_2, page_3, COUNT(*) AS paths, RANK() OVER (ORDER BY COUNT(*) DESC) AS rnk
  FROM paths WHERE page_2 IS NOT NULL AND page_3 IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT page_1, page_2, page_3, paths FROM counted WHERE rnk <= 20
"""

# Exact counterparts of the approximate queries, for tolerance checks.
DISTINCT_VIEWERS_EXACT_SQL = f"""
SELECT r.page, CAST(r.event_at AS DATE) AS day, COUNT(DISTINCT r.unit_id) AS viewers
FROM ({RESOLVED_EVENTS_SQL}) r
JOIN experiment_variants v ON v.page = r.page AND v.experiment_id = 52113
WHERE r.product_year = 2024
  AND CAST(r.event_at AS DATE) >= DATE '2025-03-03'
  AND (r.event_name IS NULL OR r.event_name = '' OR r.event_name = 'screen:viewed')
GROUP BY 1, 2
"""

EVENTS_PER_USER_SQL = f"""
SELECT unit_id, COUNT(*) AS events FROM ({RESOLVED_EVENTS_SQL}) r GROUP BY unit_id
"""
