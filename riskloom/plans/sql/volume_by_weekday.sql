-- Rows per UTC weekday, Monday first, all seven days.
WITH c AS (SELECT isodow((DATE '1970-01-01' + (epoch_us(TransactionStartTime) // 86400000000)::INTEGER)) AS pos, count(*) AS n FROM transactions WHERE TransactionStartTime IS NOT NULL GROUP BY 1),
d AS (SELECT * FROM (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'), (5, 'Friday'),
                            (6, 'Saturday'), (7, 'Sunday')) AS d(pos, day))
SELECT d.pos::INTEGER AS pos, d.day, COALESCE(c.n, 0)::BIGINT AS n FROM d LEFT JOIN c ON c.pos = d.pos
