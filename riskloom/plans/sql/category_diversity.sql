-- Shannon entropy sum(p ln(1/p)) of each customer's rows over exact ProductCategory values.
WITH c AS (
  SELECT CustomerId, ProductCategory AS v, count(*) AS n
  FROM transactions WHERE CustomerId IS NOT NULL
  GROUP BY CustomerId, ProductCategory),
tot AS (
  SELECT CustomerId, sum(n) FILTER (WHERE v IS NOT NULL) AS t FROM c GROUP BY CustomerId)
SELECT tot.CustomerId,
       COALESCE(sum(CASE WHEN c.v IS NOT NULL THEN (c.n / tot.t) * ln(tot.t / c.n) END), 0)::DOUBLE AS Category_Diversity
FROM tot JOIN c ON c.CustomerId = tot.CustomerId
GROUP BY tot.CustomerId
