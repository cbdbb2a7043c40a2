WITH sets AS (
    SELECT *, list_position(['rfm', 'value', 'uplift', 'value_adjusted'], policy) AS policy_no,
           greatest(1, (SELECT count(*) FROM trial_scores) * k_pct // 100) AS n_targeted
    FROM (SELECT *, unnest([10, 20]) AS k_pct FROM policy_scores)
)
SELECT a.k_pct, a.policy AS policy_a, b.policy AS policy_b, a.n_targeted,
       count(*) FILTER (greatest(a.policy_rank, b.policy_rank) <= a.n_targeted) AS n_shared,
       n_shared / a.n_targeted AS overlap
FROM sets a JOIN sets b ON a.client_id = b.client_id AND a.k_pct = b.k_pct AND a.policy_no < b.policy_no
GROUP BY a.k_pct, a.policy, b.policy, a.n_targeted
