WITH long AS (
    SELECT *, treatment_flg = 1 AS treated, target_flg * client_value AS earned,
           unnest(['value', 'uplift', 'value_adjusted']) AS policy,
           unnest([client_value, score, round(score * client_value, 8)]) AS priority
    FROM trial_upload_ingest
), targeted AS (
    SELECT *, greatest(1, count(*) OVER peers * k_pct // 100) AS n_targeted
    FROM (SELECT *, unnest([10, 20, 30]) AS k_pct FROM long WHERE priority IS NOT NULL)
    WINDOW peers AS (PARTITION BY upload_id, policy, k_pct)
    QUALIFY row_number() OVER (peers ORDER BY priority DESC, line_no) <= n_targeted
), overall AS (
    SELECT upload_id, sum(rate * (2 * treatment_flg - 1)) AS raw_uplift,
           1.96 * sqrt(sum(rate * (1 - rate) / n)) AS margin
    FROM (SELECT upload_id, treatment_flg, avg(target_flg) AS rate, count(*) AS n FROM trial_upload_ingest GROUP BY ALL)
    GROUP BY upload_id HAVING count(*) = 2
)
SELECT upload_id, policy, k_pct, n_targeted,
       coalesce(avg(target_flg) FILTER (treated) - avg(target_flg) FILTER (NOT treated), 0) AS uplift,
       n_targeted * coalesce(avg(earned) FILTER (treated) - avg(earned) FILTER (NOT treated), 0) AS incremental_value,
       incremental_value - 100 * n_targeted AS profit,
       raw_uplift, raw_uplift - margin AS ci_low, raw_uplift + margin AS ci_high
FROM targeted LEFT JOIN overall USING (upload_id)
GROUP BY upload_id, policy, k_pct, n_targeted, raw_uplift, margin
