WITH clients AS (
    SELECT client_id, t, y, monetary, score,
           coalesce((n_transactions - avg(n_transactions) OVER ()) / nullif(stddev_pop(n_transactions) OVER (), 0), 0)
           + coalesce((monetary - avg(monetary) OVER ()) / nullif(stddev_pop(monetary) OVER (), 0), 0)
           - coalesce((recency_days - avg(recency_days) OVER ()) / nullif(stddev_pop(recency_days) OVER (), 0), 0) AS z
    FROM trial_rankings JOIN client_histories USING (client_id)
    WHERE model_name = (SELECT model_name FROM uplift_metrics ORDER BY qini_auc DESC NULLS LAST, model_name LIMIT 1)
), long AS (
    SELECT unnest(['value', 'uplift', 'value_adjusted', 'rfm', 'random']) AS policy, client_id,
           t AS treatment_flg, y AS target_flg, monetary AS client_value,
           round(unnest([monetary, score, score * monetary, z,
                         ('0x' || md5(client_id || '|42')[:8])::BIGINT / 4294967296]), 8) AS policy_score
    FROM clients
)
SELECT *, row_number() OVER (PARTITION BY policy ORDER BY policy_score DESC, client_id) AS policy_rank FROM long
