"""Reference SQL of cohort losses, for the upsell-screen test."""

COHORT_ATTRITION_SQL = """
WITH pairs AS (
    SELECT a.unit_id, v.variant_name AS variant,
        bool_or(coalesce(a.assigned_at::date BETWEEN DATE '2025-03-03' AND DATE '2025-03-30', false)) AS in_window
    FROM assignments a JOIN experiment_variants v USING (experiment_id, variant_id)
    WHERE a.experiment_id = 52113 AND a.unit_id IS NOT NULL
    GROUP BY ALL
), accounts AS (
    SELECT unit_id, coalesce(tenure IN ('New', 'Returning'), false) AS right_tenure,
        coalesce(tier IN (SELECT tier FROM tier_prices), false) AS right_tier
    FROM account_master WHERE product_year = 2024
), judged AS (
    SELECT variant, CASE
        WHEN NOT in_window THEN 'outside_window'
        WHEN NOT EXISTS (FROM accounts c WHERE c.unit_id = p.unit_id) THEN 'no_account'
        WHEN NOT EXISTS (FROM accounts c WHERE c.unit_id = p.unit_id AND right_tenure) THEN 'tenure'
        WHEN NOT EXISTS (FROM accounts c WHERE c.unit_id = p.unit_id AND right_tenure AND right_tier) THEN 'tier'
        ELSE 'kept' END AS outcome
    FROM pairs p
), grid AS (
    SELECT variant_name AS variant, unnest(['outside_window', 'no_account', 'tenure', 'tier', 'kept']) AS outcome
    FROM experiment_variants WHERE experiment_id = 52113
)
SELECT g.variant, g.outcome, count(j.variant) AS users,
    count(j.variant) / nullif(sum(count(j.variant)) OVER (PARTITION BY g.variant), 0) AS share
FROM grid g LEFT JOIN judged j USING (variant, outcome)
GROUP BY g.variant, g.outcome
"""
