-- RFM at the cut-off 2026-10-01 00:00:00 UTC, over rows strictly before it.
WITH t AS (
  SELECT CustomerId, epoch_us(TransactionStartTime) AS us,
         CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS amt
  FROM transactions
  WHERE TransactionStartTime IS NOT NULL
    AND epoch_us(TransactionStartTime) < epoch_us(TIMESTAMPTZ '2026-10-01 00:00:00+00')),
cut AS (SELECT epoch_us(TIMESTAMPTZ '2026-10-01 00:00:00+00') AS s)
SELECT CustomerId,
       ((max(cut.s) - max(us)) // 86400000000)::BIGINT AS Recency,
       count(*) FILTER (WHERE amt > 0)::BIGINT AS Frequency,
       COALESCE(sum(amt) FILTER (WHERE amt > 0), 0)::DOUBLE AS Monetary,
       count(*)::BIGINT AS n_rows
FROM t, cut
WHERE CustomerId IS NOT NULL
GROUP BY CustomerId
