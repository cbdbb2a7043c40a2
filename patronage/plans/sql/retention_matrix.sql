PIVOT (SELECT cohort_month, 'month_' || month_offset AS label, retention_pct FROM cohort_retention)
ON label IN ('month_0', 'month_1', 'month_2', 'month_3', 'month_4', 'month_5', 'month_6', 'month_7', 'month_8',
             'month_9', 'month_10', 'month_11', 'month_12')
USING max(retention_pct)
