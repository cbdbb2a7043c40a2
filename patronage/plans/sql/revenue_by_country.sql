WITH countries AS (
    SELECT country, count(*) AS n_lines, count(DISTINCT customer_id) AS n_customers,
           count(DISTINCT invoice) AS n_invoices, round(sum(revenue), 2)::DOUBLE AS total_revenue,
           total_revenue / n_customers AS revenue_per_customer,
           100 * sum(revenue) / sum(sum(revenue)) OVER () AS pct_of_revenue,
           if(country = 'United Kingdom', 'UK', 'Non-UK') AS market
    FROM clean_lines GROUP BY country
)
SELECT *, sum(n_customers) OVER (PARTITION BY market)::BIGINT AS market_customers,
       round(sum(total_revenue) OVER (PARTITION BY market), 2) AS market_revenue
FROM countries
