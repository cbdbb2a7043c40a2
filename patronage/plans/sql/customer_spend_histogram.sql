WITH spends AS (
    SELECT 'linear' AS axis, 50 AS wanted, monetary AS x FROM rfm_metrics WHERE monetary > 0
    UNION ALL SELECT 'log10', 40, log10(monetary) FROM rfm_metrics WHERE monetary > 0
), ranges AS (
    SELECT axis, min(x) AS low, max(x) AS high, if(low < high, max(wanted), 1) AS n_bins FROM spends GROUP BY axis
), bins AS (
    SELECT *, low + (high - low) * (bin_no - 1) / n_bins AS lower_edge,
           low + (high - low) * bin_no / n_bins AS upper_edge
    FROM (SELECT *, unnest(generate_series(1, n_bins))::INT AS bin_no FROM ranges)
)
SELECT bins.axis, bin_no, lower_edge, upper_edge, count(x) AS n_customers
FROM bins LEFT JOIN spends
    ON spends.axis = bins.axis AND x + 1e-10 >= lower_edge AND (x + 1e-10 < upper_edge OR bin_no = n_bins)
GROUP BY ALL
