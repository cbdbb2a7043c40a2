WITH cases AS (
    SELECT *, incremental_revenue * margin_pct / 100 - contact_cost * n_targeted AS net,
           list_position(['rfm', 'value', 'uplift', 'value_adjusted'], policy) AS policy_no
    FROM policy_comparison, (VALUES (50), (100), (200)) costs(contact_cost),
         (VALUES (10), (20), (30)) margins(margin_pct)
    WHERE k_pct = 10 AND policy != 'random'
)
SELECT contact_cost, margin_pct, max(net) FILTER (policy = 'rfm') AS profit_rfm,
       max(net) FILTER (policy = 'value') AS profit_value, max(net) FILTER (policy = 'uplift') AS profit_uplift,
       max(net) FILTER (policy = 'value_adjusted') AS profit_value_adjusted,
       first(policy ORDER BY round(net, 2) DESC, policy_no) AS winner
FROM cases
GROUP BY contact_cost, margin_pct
