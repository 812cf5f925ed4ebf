-- uses: message_decode
SELECT topic, date_trunc('hour', published_at) AS hour_start,
       sum(m.deliveries)::BIGINT AS deliveries, count(*) AS messages,
       sum(m.deliveries - 1)::BIGINT AS redeliveries,
       count(*) FILTER (status = 'undecodable') AS undecodable,
       count(*) FILTER (status = 'incomplete') AS incomplete
FROM message_decode m
GROUP BY ALL
