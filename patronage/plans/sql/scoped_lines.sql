-- Observed and label lines of six scopes: the two contexts, and the grocer's week windows '1' to '4'.
WITH contexts AS (
    SELECT *, purchase_time::DATE AS sale_date,
           if(context = 'retail', DATE '2011-06-30', min(purchase_time::DATE) OVER (PARTITION BY context) + 546)
               AS snapshot_date
    FROM normalized_transactions
)
SELECT context AS scope, customer_id, basket_id, product_id, purchase_time, sale_date, coalesce(quantity, 0) AS units,
       coalesce(revenue, 0)::DECIMAL(24, 8) AS amount, snapshot_date, sale_date <= snapshot_date AS observed
FROM contexts
WHERE sale_date - snapshot_date <= if(context = 'retail', 162, 91)
UNION ALL
SELECT scope, household_key, basket_id::VARCHAR, product_id::VARCHAR, (DATE '2000-01-01' + day_no)::TIMESTAMP,
       DATE '2000-01-01' + day_no, coalesce(quantity, 0), coalesce(sales_value, 0)::DECIMAL(24, 8),
       DATE '2000-01-01' + max(day_no) FILTER (week_no <= last_seen) OVER (PARTITION BY scope), week_no <= last_seen
FROM grocery_lines
JOIN (VALUES ('1', 26, 34), ('2', 39, 52), ('3', 52, 65), ('4', 78, 91)) weeks(scope, last_seen, last_label)
    ON week_no <= last_label
WHERE household_key IS NOT NULL AND day_no IS NOT NULL
