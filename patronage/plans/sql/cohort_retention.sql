WITH cohorts AS (
    SELECT customer_id, min(year_month) AS cohort_month, count(*) OVER (PARTITION BY min(year_month)) AS cohort_size
    FROM clean_lines GROUP BY customer_id
)
SELECT cohort_month, year_month AS obs_month, date_diff('month', cohort_month, year_month)::INT AS month_offset,
       count(DISTINCT customer_id) AS active_customers, 100 * active_customers / max(cohort_size) AS retention_pct
FROM clean_lines JOIN cohorts USING (customer_id)
GROUP BY cohort_month, year_month
