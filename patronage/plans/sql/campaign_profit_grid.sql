SELECT window_id, model_name, margin_pct, contact_cost, n // 10 AS n_contacted, sum(if(r <= n // 10, y, 0)) AS captured,
       captured * margin_pct / 100 - contact_cost * n_contacted AS net_profit,
       100 * net_profit / nullif(contact_cost * n_contacted, 0) AS roi_pct
FROM ranked_forecasts, (VALUES (10), (20), (30)) margins(margin_pct), (VALUES (1), (3), (5)) costs(contact_cost)
GROUP BY window_id, model_name, margin_pct, contact_cost, n
