-- Rows, debits and credits with their sums; zero and null amounts are neither.
WITH t AS (SELECT * REPLACE (CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS Amount) FROM transactions)
SELECT count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE Amount > 0)::BIGINT AS n_debits,
       count(*) FILTER (WHERE Amount < 0)::BIGINT AS n_credits,
       COALESCE(sum(Amount) FILTER (WHERE Amount > 0), 0)::DOUBLE AS debit_sum,
       COALESCE(sum(Amount) FILTER (WHERE Amount < 0), 0)::DOUBLE AS credit_sum
FROM t
