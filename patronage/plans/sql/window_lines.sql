-- Clean lines repeated for each backtest window that observes or labels them; window 0 is the single snapshot.
SELECT *, invoice_date < cutoff AS observed
FROM (VALUES (0, TIMESTAMP '2011-07-01', DATE '2011-12-09'), (1, TIMESTAMP '2010-12-01', DATE '2011-02-28'),
             (2, TIMESTAMP '2011-03-01', DATE '2011-05-31'), (3, TIMESTAMP '2011-06-01', DATE '2011-12-09'),
             (4, TIMESTAMP '2010-09-01', DATE '2010-11-30'), (5, TIMESTAMP '2011-09-01', DATE '2011-11-30')
     ) windows(window_id, cutoff, last_label_day)
JOIN clean_lines ON sale_date BETWEEN DATE '2009-12-01' AND last_label_day
