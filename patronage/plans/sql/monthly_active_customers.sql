SELECT year_month, count(DISTINCT customer_id) AS active_customers, count(DISTINCT invoice) AS n_invoices,
       round(sum(revenue), 2)::DOUBLE AS revenue, round(sum(revenue), 2) / active_customers AS revenue_per_active
FROM clean_lines
GROUP BY year_month
