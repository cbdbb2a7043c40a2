-- The unquoted, trimmed cells of every non-empty line of both kinds of upload.
SELECT kind, upload_id, line_no,
       [trim(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell))
        FOR cell IN regexp_extract_all(',' || line_text, ', *("(?:[^"]|"")*"|[^,]*)', 1)] AS cells
FROM (SELECT 'orders' AS kind, * FROM order_uploads UNION ALL SELECT 'trial', * FROM trial_uploads)
WHERE line_text != ''
