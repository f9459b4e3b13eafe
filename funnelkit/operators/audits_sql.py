"""Reference SQL (DuckDB dialect) for the audit and breakdown queries of the upsell-screen test,
written from the query definitions with correlated subqueries and plain joins; the tests compare
it with the Spark jobs."""

from __future__ import annotations

from funnelkit.operators.funnel_sql import (
    ATTACH_ACTIVITY_SQL,
    EXPERIMENT_COHORT_SQL,
    FUNNEL_REPORT_SQL,
    FUNNEL_ROWS_SQL,
    RESOLVED_EVENTS_SQL,
)

_COHORT_UNITS = f"(SELECT DISTINCT unit_id, variant FROM ({EXPERIMENT_COHORT_SQL}) q)"
_LISTED = "(SELECT item_id FROM listed_products WHERE listed)"

DAILY_ASSIGNMENT_COUNTS_SQL = """
SELECT CAST(a.assigned_at AS DATE) AS day, a.variant_id, v.variant_name AS variant,
       COUNT(*) AS rows, COUNT(DISTINCT a.unit_id) AS users
FROM assignments a
LEFT JOIN experiment_variants v ON v.variant_id = a.variant_id AND v.experiment_id = 52113
WHERE a.experiment_id = 52113 AND a.assigned_at IS NOT NULL
GROUP BY 1, 2, 3
"""

STAGING_RECONCILIATION_SQL = """
WITH days AS (
  SELECT load_date FROM click_events WHERE load_date IS NOT NULL
  UNION
  SELECT load_date FROM staged_events WHERE load_date IS NOT NULL
), counted AS (
  SELECT d.load_date,
         (SELECT COUNT(*) FROM click_events c WHERE c.load_date = d.load_date) AS fact_rows,
         (SELECT COUNT(*) FROM staged_events s WHERE s.load_date = d.load_date) AS staged_rows,
         (SELECT COUNT(*) FROM click_events c WHERE c.load_date = d.load_date
            AND EXISTS (SELECT 1 FROM staged_events s WHERE s.event_id = c.event_id AND s.load_date = c.load_date))
           AS matched_fact_rows,
         (SELECT COUNT(*) FROM staged_events s WHERE s.load_date = d.load_date
            AND NOT EXISTS (SELECT 1 FROM click_events c WHERE c.event_id = s.event_id AND c.load_date = s.load_date))
           AS staging_only_rows
  FROM days d
)
SELECT load_date, fact_rows, staged_rows, matched_fact_rows, fact_rows - matched_fact_rows AS fact_only_rows,
       staging_only_rows
FROM counted
"""

ORPHAN_CLICK_EVENTS_SQL = """
SELECT c.account_key, COUNT(*) AS events, MIN(c.event_at) AS first_event_at, MAX(c.event_at) AS last_event_at
FROM click_events c
WHERE NOT EXISTS (SELECT 1 FROM account_keys k WHERE k.account_key = c.account_key AND k.unit_id IS NOT NULL)
GROUP BY c.account_key
"""

DUPLICATE_EVENT_AUDIT_SQL = """
SELECT event_id, SUM(n) AS copies, COUNT(*) AS versions, COUNT(*) = 1 AS exact_repeat
FROM (
  SELECT event_id, load_date, account_key, product_year, event_at, page, event_name, action, COUNT(*) AS n
  FROM click_events
  WHERE event_id IS NOT NULL
  GROUP BY ALL
) v
GROUP BY event_id
HAVING SUM(n) > 1
"""

LATE_EVENT_ARRIVALS_SQL = """
SELECT load_date, COUNT(*) AS total_rows,
       SUM(CASE WHEN load_date > CAST(event_at AS DATE) THEN 1 ELSE 0 END) AS late_rows,
       CAST(MAX(datediff('day', CAST(event_at AS DATE), load_date)) AS INTEGER) AS max_delay_days
FROM click_events
WHERE load_date IS NOT NULL AND event_at IS NOT NULL
GROUP BY load_date
"""

MULTI_ROW_UNITS_SQL = f"""
SELECT unit_id, COUNT(*) AS cohort_rows, COUNT(DISTINCT variant) AS variants,
       COUNT(DISTINCT CAST(raw_complete_flag AS VARCHAR) || '|' || tier || '|' || age_segment || '|' || tenure)
         AS account_versions
FROM ({EXPERIMENT_COHORT_SQL}) c
GROUP BY unit_id
HAVING COUNT(*) > 1
"""

CROSS_VARIANT_EXPOSURE_SQL = f"""
SELECT b.variant, v.variant_name AS viewed_variant, COUNT(DISTINCT b.unit_id) AS users
FROM {_COHORT_UNITS} b
JOIN ({RESOLVED_EVENTS_SQL}) r ON r.unit_id = b.unit_id
JOIN experiment_variants v ON v.page = r.page AND v.experiment_id = 52113
WHERE r.product_year = 2024
  AND CAST(r.event_at AS DATE) >= DATE '2025-03-03'
  AND (r.event_name IS NULL OR r.event_name IN ('', 'screen:viewed'))
  AND v.variant_name <> b.variant
GROUP BY 1, 2
"""

CLICKS_WITHOUT_VIEW_SQL = f"""
SELECT variant,
       SUM(CASE WHEN clicked THEN 1 ELSE 0 END) AS rows_clicked,
       SUM(CASE WHEN clicked AND NOT viewed THEN 1 ELSE 0 END) AS rows_without_view
FROM (
  SELECT variant,
         CASE variant
           WHEN 'chart' THEN COALESCE(confirm_rule_1 = 1 OR confirm_rule_2 = 1, false)
           WHEN 'solo' THEN COALESCE(confirm_rule_3 = 1, false)
           WHEN 'lite_solo' THEN COALESCE(confirm_rule_4 = 1, false)
           WHEN 'lite_chart' THEN COALESCE(confirm_rule_5 = 1 OR confirm_rule_6 = 1, false)
         END AS clicked,
         CASE variant
           WHEN 'chart' THEN COALESCE(view_chart = 1, false)
           WHEN 'solo' THEN COALESCE(view_solo = 1, false)
           WHEN 'lite_solo' THEN COALESCE(view_lite_solo = 1, false)
           WHEN 'lite_chart' THEN COALESCE(view_lite_chart = 1, false)
         END AS viewed
  FROM ({ATTACH_ACTIVITY_SQL}) a
) x
GROUP BY variant
"""

REFUND_UNITS_SQL = f"""
SELECT unit_id, variant, tier, funnel_revenue
FROM ({FUNNEL_ROWS_SQL}) u
WHERE complete_flag = 1 AND funnel_revenue < 0
"""

REVENUE_BY_ITEM_SQL = f"""
SELECT b.variant, l.item_id, COUNT(*) AS lines, CAST(SUM(l.amount) AS DECIMAL(28,2)) AS net_amount
FROM revenue_lines l
JOIN {_COHORT_UNITS} b ON b.unit_id = l.unit_id
WHERE l.fiscal_year = 2025
  AND l.sale_date >= DATE '2025-03-03'
  AND (l.promo IS NULL OR l.promo NOT IN ('under25_deal', 'switch_bonus'))
  AND l.item_id IN {_LISTED}
GROUP BY 1, 2
"""

PROMO_EXCLUSION_IMPACT_SQL = f"""
SELECT b.variant, l.promo, COALESCE(l.promo IN ('under25_deal', 'switch_bonus'), false) AS excluded,
       CAST(SUM(l.amount) AS DECIMAL(28,2)) AS net_amount
FROM revenue_lines l
JOIN {_COHORT_UNITS} b ON b.unit_id = l.unit_id
WHERE l.fiscal_year = 2025
  AND l.sale_date >= DATE '2025-03-03'
  AND l.item_id IN {_LISTED}
GROUP BY 1, 2
"""

HEAVY_ACCOUNTS_TOP_SQL = """
SELECT account_key, events, CAST(events AS DOUBLE) / total AS share, active_days, resolved
FROM (
  SELECT c.account_key, COUNT(*) AS events, COUNT(DISTINCT CAST(c.event_at AS DATE)) AS active_days,
         EXISTS (SELECT 1 FROM account_keys k WHERE k.account_key = c.account_key AND k.unit_id IS NOT NULL)
           AS resolved,
         RANK() OVER (ORDER BY COUNT(*) DESC) AS rnk,
         SUM(COUNT(*)) OVER () AS total
  FROM click_events c
  WHERE c.account_key IS NOT NULL
  GROUP BY c.account_key
) t
WHERE rnk <= 20
"""

_WITHOUT_HEAVY = """(
  SELECT * FROM click_events
  WHERE account_key IS NULL OR account_key NOT IN (
    SELECT account_key FROM click_events WHERE account_key IS NOT NULL GROUP BY account_key
    HAVING COUNT(*) > 0.05 * (SELECT COUNT(*) FROM click_events WHERE account_key IS NOT NULL)))"""

TEST_ACCOUNT_EXCLUDED_REPORT_SQL = FUNNEL_REPORT_SQL.replace("FROM click_events c", f"FROM {_WITHOUT_HEAVY} c")

SEGMENT_MIX_SQL = f"""
WITH cohort AS ({EXPERIMENT_COHORT_SQL}),
cells AS (
  SELECT variant, 'tier' AS dimension, tier AS level, COUNT(*) AS n_rows FROM cohort GROUP BY 1, 2, 3
  UNION ALL
  SELECT variant, 'age_segment', age_segment, COUNT(*) FROM cohort GROUP BY 1, 2, 3
  UNION ALL
  SELECT variant, 'tenure', tenure, COUNT(*) FROM cohort GROUP BY 1, 2, 3
)
SELECT c.variant, c.dimension, c.level, c.n_rows,
       CAST(c.n_rows AS DOUBLE) / (SELECT COUNT(*) FROM cohort x WHERE x.variant = c.variant) AS share
FROM cells c
"""

CONTACT_KEY_MATCH_SQL = f"""
SELECT t.contact_unit_id, m.unit_id AS matched_unit_id,
       CASE WHEN regexp_matches(trim(t.contact_unit_id), '^[+-]?[0-9]+$')
            THEN TRY_CAST(trim(t.contact_unit_id) AS BIGINT) END AS numeric_unit_id
FROM (SELECT DISTINCT unit_id AS contact_unit_id FROM care_contacts WHERE unit_id IS NOT NULL) t
LEFT JOIN (SELECT DISTINCT unit_id FROM ({EXPERIMENT_COHORT_SQL}) q) m
  ON CAST(m.unit_id AS VARCHAR) = t.contact_unit_id
"""
