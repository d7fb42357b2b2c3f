-- Per customer: latest time, debit count, debit sum and row count over the whole feed.
WITH t AS (SELECT CustomerId, TransactionStartTime, CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS amt
           FROM transactions WHERE CustomerId IS NOT NULL)
SELECT CustomerId, max(TransactionStartTime) AS last_time, count(*) FILTER (WHERE amt > 0)::BIGINT AS Frequency,
       COALESCE(sum(amt) FILTER (WHERE amt > 0), 0)::DOUBLE AS Monetary, count(*)::BIGINT AS n_rows
FROM t GROUP BY CustomerId
