"""Reference SQL (DuckDB dialect) for the streaming jobs: what each must equal once the streams
have been read completely."""

from __future__ import annotations

from funnelkit.operators.funnel_sql import (
    CONFIRM_FLAGS_SQL,
    CONTACT_FLAGS_SQL,
    EXPERIMENT_COHORT_SQL,
    FUNNEL_REPORT_SQL,
    VIEW_FLAGS_SQL,
)

STREAMING_FUNNEL_FLAGS_SQL = f"""
SELECT COALESCE(v.unit_id, c.unit_id) AS unit_id,
       COALESCE(v.view_chart, 0) AS view_chart, COALESCE(v.view_solo, 0) AS view_solo,
       COALESCE(v.view_lite_solo, 0) AS view_lite_solo, COALESCE(v.view_lite_chart, 0) AS view_lite_chart,
       COALESCE(c.confirm_rule_1, 0) AS confirm_rule_1, COALESCE(c.confirm_rule_2, 0) AS confirm_rule_2,
       COALESCE(c.confirm_rule_3, 0) AS confirm_rule_3, COALESCE(c.confirm_rule_4, 0) AS confirm_rule_4,
       COALESCE(c.confirm_rule_5, 0) AS confirm_rule_5, COALESCE(c.confirm_rule_6, 0) AS confirm_rule_6
FROM ({VIEW_FLAGS_SQL}) v
FULL OUTER JOIN ({CONFIRM_FLAGS_SQL}) c ON c.unit_id = v.unit_id
"""

STREAMING_FUNNEL_REPORT_SQL = FUNNEL_REPORT_SQL

STREAMING_HOURLY_PAGE_VIEWS_SQL = """
SELECT page, date_trunc('hour', event_at) AS window_start, COUNT(*) AS views
FROM click_events
WHERE event_at IS NOT NULL AND (event_name IS NULL OR event_name = '' OR event_name = 'screen:viewed')
GROUP BY 1, 2
"""

STREAMING_REVENUE_BY_VARIANT_SQL = f"""
SELECT b.variant, COUNT(*) AS lines, CAST(SUM(l.amount) AS DECIMAL(28,2)) AS net_amount
FROM revenue_lines l
JOIN (SELECT DISTINCT unit_id, variant FROM ({EXPERIMENT_COHORT_SQL}) q) b ON b.unit_id = l.unit_id
WHERE l.fiscal_year = 2025
  AND l.sale_date >= DATE '2025-03-03'
  AND (l.promo IS NULL OR l.promo NOT IN ('under25_deal', 'switch_bonus'))
  AND l.item_id IN (SELECT item_id FROM listed_products WHERE listed)
GROUP BY 1
"""

STREAMING_CONTACT_FLAGS_SQL = CONTACT_FLAGS_SQL
