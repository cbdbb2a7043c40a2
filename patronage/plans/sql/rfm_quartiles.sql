WITH customers AS (
    SELECT customer_id,
           1 + date_diff('microsecond', max(invoice_date), max(max(invoice_date)) OVER ()) // 86400000000 AS recency,
           count(DISTINCT invoice) AS frequency, round(sum(revenue), 2)::DOUBLE AS monetary
    FROM clean_lines GROUP BY customer_id
), placed AS (
    SELECT *, row_number() OVER (ORDER BY frequency, customer_id) AS p, count(*) OVER () AS n,
           min(recency) OVER () AS r_min, list_distinct(quantile_cont(recency, [0.25, 0.5, 0.75]) OVER ()) AS r_edges,
           min(monetary) OVER () AS m_min, list_distinct(quantile_cont(monetary, [0.25, 0.5, 0.75]) OVER ()) AS m_edges
    FROM customers
)
SELECT customer_id, recency, frequency, monetary,
       1 + len([e FOR e IN r_edges IF e > r_min AND e < recency])::INT AS r_quartile,
       greatest(1, ceil(4 * (p - 1) / nullif(n - 1, 0)))::INT AS f_quartile,
       1 + len([e FOR e IN m_edges IF e > m_min AND e < monetary])::INT AS m_quartile
FROM placed
