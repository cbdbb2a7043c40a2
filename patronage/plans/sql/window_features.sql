WITH seen AS (SELECT * FROM window_lines WHERE observed),
gaps AS (
    SELECT window_id, customer_id,
           date_diff('microsecond',
                     lag(min(invoice_date)) OVER (PARTITION BY window_id, customer_id ORDER BY min(invoice_date)),
                     min(invoice_date)) // 86400000000 AS gap
    FROM seen GROUP BY window_id, customer_id, invoice
), rhythm AS (
    SELECT window_id, customer_id, coalesce(avg(gap), 0) AS avg_days_between_orders,
           if(avg_days_between_orders = 0, 0, stddev_samp(gap) / avg(gap)) AS regularity
    FROM gaps GROUP BY window_id, customer_id
), usual AS (
    SELECT window_id, customer_id, country FROM seen WHERE country IS NOT NULL GROUP BY window_id, customer_id, country
    QUALIFY row_number() OVER (PARTITION BY window_id, customer_id ORDER BY count(*) DESC, country) = 1
), totals AS (
    SELECT window_id, customer_id, min(date_diff('microsecond', invoice_date, cutoff)) // 86400000000 AS recency,
           count(DISTINCT invoice) AS frequency, round(sum(revenue), 2)::DOUBLE AS monetary,
           max(date_diff('microsecond', invoice_date, cutoff)) // 86400000000 AS tenure,
           count(DISTINCT year_month) AS active_months, count(DISTINCT stock_code) AS product_diversity,
           monetary / frequency AS avg_order_value,
           date_diff('microsecond', min(invoice_date), max(invoice_date)) // 86400000000 AS purchase_span
    FROM seen GROUP BY window_id, customer_id
)
SELECT totals.* EXCLUDE (purchase_span), avg_days_between_orders, regularity,
       if(country = 'United Kingdom', 1, 0) AS is_uk, purchase_span, coalesce(country, 'Unknown') AS country
FROM totals JOIN rhythm USING (window_id, customer_id) LEFT JOIN usual USING (window_id, customer_id)
