WITH customers AS (
    SELECT upload_id, customer_ref,
           1 + date_diff('second', max(order_time), max(max(order_time)) OVER (PARTITION BY upload_id)) // 86400
               AS recency,
           count(DISTINCT invoice) AS frequency, round(sum(revenue), 6) AS monetary,
           last(country ORDER BY line_no) AS country
    FROM order_upload_ingest GROUP BY upload_id, customer_ref
), cuts AS (
    SELECT upload_id, list_select(r, places) AS r_cuts, list_select(f, places) AS f_cuts,
           list_select(m, places) AS m_cuts
    FROM (SELECT *, [j * (len(r) - 1) // 5 + 1 FOR j IN range(1, 5)] AS places
          FROM (SELECT upload_id, list_sort(list(recency)) AS r, list_sort(list(frequency)) AS f,
                       list_sort(list(monetary)) AS m FROM customers GROUP BY upload_id))
), scored AS (
    SELECT customers.*, 5 - len([c FOR c IN r_cuts IF c < recency])::INT AS r_score,
           1 + len([c FOR c IN f_cuts IF c < frequency])::INT AS f_score,
           1 + len([c FOR c IN m_cuts IF c < monetary])::INT AS m_score, r_score + f_score + m_score AS total
    FROM customers JOIN cuts USING (upload_id)
)
SELECT * EXCLUDE (total),
       CASE WHEN total >= 13 THEN 'Champion' WHEN total >= 10 THEN 'Loyal' WHEN total >= 7 THEN 'At-Risk'
            WHEN total >= 5 THEN 'Lost' ELSE 'New' END AS segment
FROM scored
