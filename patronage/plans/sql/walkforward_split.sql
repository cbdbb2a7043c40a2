WITH numbered AS (
    SELECT *, row_number() OVER (stratum ORDER BY md5(customer_id || '|42')) AS p, count(*) OVER stratum AS n,
           row_number() OVER (whole ORDER BY customer_id) <= 4 * count(*) OVER whole // 5 AS among_first
    FROM walkforward_labels
    WINDOW stratum AS (PARTITION BY window_id, is_vip), whole AS (PARTITION BY window_id)
)
SELECT window_id, customer_id, is_vip,
       CASE WHEN p <= 0.2 * n + 0.5 THEN 'test' WHEN p <= 0.35 * n + 0.5 THEN 'calibration'
            WHEN p <= 0.4475 * n + 0.5 THEN 'validation' ELSE 'fit' END AS fold,
       if(among_first, 'train', 'test') AS positional_fold
FROM numbered
