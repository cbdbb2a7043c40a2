WITH long AS (
    SELECT is_vip, unnest(range(1, 7)) AS feature_no,
           unnest([recency, frequency, monetary, tenure, avg_order_value, active_months]) AS x
    FROM retail_snapshot_dataset
)
SELECT ['recency', 'frequency', 'monetary', 'tenure', 'avg_order_value', 'active_months'][feature_no] AS feature,
       avg(x) FILTER (is_vip = 1) AS vip_mean, avg(x) FILTER (is_vip = 0) AS non_vip_mean,
       vip_mean / (non_vip_mean + 1e-8) AS difference_ratio
FROM range(1, 7) features(feature_no) LEFT JOIN long USING (feature_no)
GROUP BY feature_no
