WITH aliases AS (
    SELECT field, unnest(names) AS name, generate_subscripts(names, 1) AS preference
    FROM (VALUES ('arm', ['treatment_flg', 'treatment', 'treat', 'is_treated', 'group', 'w']),
                 ('outcome', ['converted', 'conversion', 'target', 'outcome', 'response', 'purchase', 'bought', 'y']),
                 ('value', ['value_proxy', 'value', 'monetary', 'clv', 'spend', 'revenue', 'amount', 'sales']),
                 ('score', ['uplift_score', 'uplift', 'score', 'tau', 'cate'])) lists(field, names)
), headers AS (
    SELECT upload_id, lower(unnest(cells)) AS title, generate_subscripts(cells, 1) AS place
    FROM upload_cells WHERE kind = 'trial' AND line_no = 0
), chosen AS (
    SELECT upload_id, field, first(place ORDER BY title != name, preference, place) AS place
    FROM headers JOIN aliases ON contains(title, name) GROUP BY upload_id, field
), numbers AS (
    SELECT upload_id, line_no, field, regexp_replace(cells[place], '[, ]', '', 'g') AS digits,
           if(regexp_full_match(digits, '-?\d+(\.\d+)?'), try_cast(digits AS DOUBLE), 0) AS x
    FROM upload_cells JOIN chosen USING (upload_id) WHERE kind = 'trial' AND line_no > 0
)
SELECT upload_id, line_no, max(x) FILTER (field = 'arm')::INT AS treatment_flg,
       (max(x) FILTER (field = 'outcome') > 0)::INT AS target_flg,
       coalesce(max(x) FILTER (field = 'value'), 1) AS client_value, max(x) FILTER (field = 'score') AS score
FROM numbers
GROUP BY upload_id, line_no
HAVING max(x) FILTER (field = 'arm') IN (0, 1) AND bool_or(field = 'outcome')
