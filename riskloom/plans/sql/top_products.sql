-- The ten most frequent products, ties by ProductId.
SELECT row_number() OVER (ORDER BY n DESC, ProductId ASC)::INTEGER AS rank, ProductId, n
FROM (SELECT ProductId, count(*)::BIGINT AS n FROM transactions WHERE ProductId IS NOT NULL GROUP BY ProductId
      ORDER BY n DESC, ProductId ASC LIMIT 10)
