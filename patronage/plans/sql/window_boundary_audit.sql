WITH midnight AS (
    SELECT window_id, customer_id, round(sum(revenue) FILTER (observed), 2)::DOUBLE AS monetary,
           round(sum(if(observed, 0, revenue)), 2)::DOUBLE AS actual_clv,
           min(date_diff('microsecond', invoice_date, cutoff - INTERVAL 1 DAY)) FILTER (observed) // 86400000000 AS recency
    FROM window_lines
    WHERE invoice_date <= if(observed, cutoff - INTERVAL 1 DAY, last_label_day::TIMESTAMP)
    GROUP BY window_id, customer_id HAVING bool_or(observed)
), flagged AS (
    SELECT *, round(quantile_cont(actual_clv, 0.9) OVER (PARTITION BY window_id), 6) AS vip_threshold,
           (actual_clv >= vip_threshold)::INT AS is_vip
    FROM midnight
)
SELECT window_id, count(*) AS n_customers, count(*) - count(m.monetary) AS n_dropped,
       count(*) FILTER (f.monetary <> m.monetary) AS n_monetary_changed,
       count(*) FILTER (l.actual_clv <> m.actual_clv) AS n_clv_changed,
       count(*) FILTER (l.is_vip <> m.is_vip) AS n_vip_changed,
       round(coalesce(sum(f.monetary - m.monetary), 0), 2) AS monetary_lost,
       round(coalesce(sum(l.actual_clv - m.actual_clv), 0), 2) AS clv_lost,
       avg(m.recency) AS mean_recency, max(m.vip_threshold) AS vip_threshold
FROM walkforward_features f JOIN walkforward_labels l USING (window_id, customer_id)
LEFT JOIN flagged m USING (window_id, customer_id)
GROUP BY window_id
