WITH headers AS (
    SELECT upload_id, [lower(cell) FOR cell IN cells] AS h FROM upload_cells WHERE kind = 'orders' AND line_no = 0
), fields AS (
    SELECT upload_id, line_no, list_resize(cells, len(h), '') AS c,
           c[coalesce(list_position(h, 'invoice'), list_position(h, 'invoiceno'))] AS invoice_text,
           c[coalesce(list_position(h, 'quantity'), list_position(h, 'qty'))] AS quantity_text,
           c[coalesce(list_position(h, 'invoicedate'), list_position(h, 'date'))] AS date_text,
           c[coalesce(list_position(h, 'price'), list_position(h, 'unitprice'))] AS price_text,
           c[coalesce(list_position(h, 'customer id'), list_position(h, 'customerid'), list_position(h, 'custid'),
                      list_position(h, 'customer'))] AS customer_text,
           c[list_position(h, 'country')] AS country_text
    FROM upload_cells JOIN headers USING (upload_id) WHERE kind = 'orders' AND line_no > 0
), typed AS (
    SELECT *, regexp_replace(customer_text, '\.0$', '') AS customer_ref,
           try_strptime(date_text, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%m/%d/%Y %H:%M'])
               AS order_time,
           try_cast(quantity_text AS DOUBLE) AS quantity, try_cast(price_text AS DOUBLE) AS price
    FROM fields
    WHERE regexp_full_match(quantity_text || ' ' || price_text, '\d+(\.\d+)? \d+(\.\d+)?') AND customer_text != ''
      AND regexp_full_match(date_text, '\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?|\d\d?/\d\d?/\d{4} \d\d?:\d\d')
)
SELECT upload_id, line_no, customer_ref, coalesce(invoice_text, customer_ref || '|' || epoch_ms(order_time)) AS invoice,
       order_time, quantity, price, quantity * price AS revenue,
       if(country_text != '', country_text, 'Unknown') AS country
FROM typed
WHERE order_time IS NOT NULL AND quantity > 0 AND price > 0
