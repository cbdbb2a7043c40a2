WITH cells AS (
    SELECT customer_id, unnest(['revenue', 'frequency', 'aov']) AS measure,
           regexp_replace(unnest([revenue_text, frequency_text, aov_text]), ' *([][,]) *', '\1', 'g') AS packed,
           '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?' AS bare
    FROM sequence_exports
), lists AS (
    SELECT customer_id, measure,
           if(measure = 'frequency', bare, '(' || bare || '|np\.float64\(' || bare || '\))') AS item,
           if(regexp_full_match(packed, '\[(' || item || '(,' || item || ')*)?\]'),
              regexp_extract_all(replace(packed, 'np.float64', ''), bare)::DOUBLE[], NULL) AS numbers,
           numbers IS NULL
               OR len([x FOR x IN numbers IF isinf(x) OR measure = 'frequency' AND abs(x) >= 2 ** 63]) > 0 AS bad,
           if(bad, [0 FOR x IN range(19)], numbers)[:18] AS kept
    FROM cells
)
SELECT customer_id, first(kept) FILTER (measure = 'revenue') AS revenue_seq,
       [trunc(x)::BIGINT FOR x IN first(kept) FILTER (measure = 'frequency')] AS frequency_seq,
       first(kept) FILTER (measure = 'aov') AS aov_seq, sum(bad::INT)::INT AS n_bad_cells
FROM lists
GROUP BY customer_id
