WITH arms AS (
    SELECT treatment_flg, count(*) AS n, sum(target_flg)::BIGINT AS n_buyers, avg(target_flg) AS p, 1.96 ** 2 / n AS w
    FROM campaign_outcomes GROUP BY treatment_flg
)
SELECT treatment_flg, n AS n_clients, n_buyers, p AS response_rate,
       (p + w / 2 - sqrt(w * p * (1 - p) + w * w / 4)) / (1 + w) AS wilson_low,
       (p + w / 2 + sqrt(w * p * (1 - p) + w * w / 4)) / (1 + w) AS wilson_high,
       if(count(*) OVER () = 2, sum(p * (2 * treatment_flg - 1)) OVER (), NULL) AS raw_uplift
FROM arms
