SELECT try_cast(scope AS INT) AS window_id, * EXCLUDE (scope, spend_seq, orders_seq, actual_clv, is_vip),
       actual_clv, is_vip
FROM scope_rfm JOIN scope_behaviour USING (scope, customer_id) JOIN scope_trends USING (scope, customer_id)
WHERE scope NOT IN ('retail', 'grocery')
