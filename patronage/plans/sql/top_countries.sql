SELECT country, n_lines, total_revenue, pct_of_revenue,
       row_number() OVER (ORDER BY total_revenue DESC, country) AS revenue_rank,
       row_number() OVER (ORDER BY n_lines DESC, country) AS lines_rank
FROM revenue_by_country
WHERE country IS NOT NULL
QUALIFY revenue_rank <= 10 OR lines_rank <= 10
