SELECT round(sum(monetary), 2) AS total_revenue, count(*) AS total_customers,
       (SELECT coalesce(sum(n_invoices), 0)::BIGINT FROM monthly_active_customers) AS total_invoices,
       avg(avg_order_value) AS avg_order_value, 100 * avg((recency <= 90)::INT) AS retention_90d,
       count(*) FILTER (recency > 90) AS n_churn_candidates,
       (SELECT sum(pct_of_total_revenue) FROM top_customers_monetary) AS top100_pct,
       date_trunc('month', min(first_purchase))::DATE AS month_min,
       date_trunc('month', max(last_purchase))::DATE AS month_max
FROM rfm_metrics
