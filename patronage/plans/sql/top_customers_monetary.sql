SELECT row_number() OVER by_value::INT AS customer_rank, customer_id, monetary AS total_revenue,
       frequency AS n_invoices, first_purchase, last_purchase, country,
       100 * monetary / nullif(sum(monetary) OVER (), 0) AS pct_of_total_revenue,
       100 * sum(monetary) OVER by_value / nullif(sum(monetary) OVER (), 0) AS cumulative_pct
FROM rfm_metrics
WINDOW by_value AS (ORDER BY monetary DESC, customer_id)
QUALIFY customer_rank <= 100
