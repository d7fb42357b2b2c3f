-- Rows per non-null ChannelId value, ranked by count then value.
SELECT ChannelId, count(*)::BIGINT AS n,
       row_number() OVER (ORDER BY count(*) DESC, ChannelId ASC)::INTEGER AS rank
FROM transactions WHERE ChannelId IS NOT NULL GROUP BY ChannelId
