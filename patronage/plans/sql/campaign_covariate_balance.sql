WITH long AS (
    SELECT treatment_flg = 1 AS treated, unnest(range(1, 9)) AS covariate_no,
           unnest([monetary, n_transactions, avg_basket_value, recency_days, tenure_days, n_product_lines,
                   points_received, age]) AS x
    FROM campaign_client_features
), compared AS (
    SELECT ['monetary', 'n_transactions', 'avg_basket_value', 'recency_days', 'tenure_days', 'n_product_lines',
            'points_received', 'age'][covariate_no] AS covariate,
           avg(x) FILTER (treated) AS treated_mean, avg(x) FILTER (NOT treated) AS control_mean,
           coalesce((treated_mean - control_mean)
                    / nullif(sqrt((var_samp(x) FILTER (treated) + var_samp(x) FILTER (NOT treated)) / 2), 0), 0) AS smd,
           abs(smd) < 0.1 AS balanced
    FROM range(1, 9) covariates(covariate_no) LEFT JOIN long USING (covariate_no) GROUP BY covariate_no
)
SELECT *, bool_and(balanced) OVER () AS all_balanced FROM compared
