SELECT market, count(*) AS n_countries, sum(n_customers)::BIGINT AS n_customers,
       round(sum(total_revenue), 2) AS revenue, revenue / sum(n_customers) AS revenue_per_customer
FROM revenue_by_country
GROUP BY market
