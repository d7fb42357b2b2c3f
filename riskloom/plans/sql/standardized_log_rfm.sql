-- Z-scores of log RFM with the population deviation; a constant column is only centred.
WITH t AS (
  SELECT CustomerId, epoch_us(TransactionStartTime) AS us,
         CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS amt
  FROM transactions),
snap AS (SELECT max(us) + 86400000000 AS s FROM t),
l AS (
  SELECT CustomerId,
         ln(1 + COALESCE((max(snap.s) - max(us)) // 86400000000, 0)) AS r,
         ln(1 + count(*) FILTER (WHERE amt > 0)) AS f,
         ln(1 + COALESCE(sum(amt) FILTER (WHERE amt > 0), 0)) AS m
  FROM t, snap WHERE CustomerId IS NOT NULL GROUP BY CustomerId),
s AS (SELECT avg(r) AS mr, stddev_pop(r) AS sr, avg(f) AS mf, stddev_pop(f) AS sf,
             avg(m) AS mm, stddev_pop(m) AS sm FROM l)
SELECT CustomerId,
       (r - mr) / CASE WHEN sr = 0 THEN 1 ELSE sr END AS z_recency,
       (f - mf) / CASE WHEN sf = 0 THEN 1 ELSE sf END AS z_frequency,
       (m - mm) / CASE WHEN sm = 0 THEN 1 ELSE sm END AS z_monetary
FROM l, s
