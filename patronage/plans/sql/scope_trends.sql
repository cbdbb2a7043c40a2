WITH sales AS (
    SELECT scope, customer_id, 11 - date_diff('month', sale_date, snapshot_date) AS period,
           round(sum(amount), 2) AS spent, count(DISTINCT basket_id) AS visits
    FROM scoped_lines WHERE observed GROUP BY ALL
), panel AS (
    SELECT scope, customer_id, period, coalesce(spent, 0) AS spend, coalesce(visits, 0) AS baskets
    FROM (SELECT scope, customer_id, unnest(range(12)) AS period FROM scope_rfm)
    LEFT JOIN sales USING (scope, customer_id, period)
)
SELECT scope, customer_id, list(spend::DOUBLE ORDER BY period) AS spend_seq,
       list(baskets ORDER BY period) AS orders_seq, sum(spend) FILTER (period = 11)::DOUBLE AS spend_last_period,
       sum(spend) FILTER (period >= 6)::DOUBLE AS spend_recent_half,
       (spend_recent_half + 1) / nullif(sum(spend) FILTER (period < 6) + 1, 0) AS recent_vs_older_ratio,
       count(*) FILTER (baskets > 0) AS active_periods,
       regr_slope(spend, period) AS spend_slope, regr_slope(baskets, period) AS orders_slope
FROM panel
GROUP BY scope, customer_id
