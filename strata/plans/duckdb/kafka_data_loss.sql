-- Held offsets per topic partition; requesting the earliest loses nothing.

SELECT topic, "partition", min("offset") AS earliest, max("offset") AS latest, count(*) AS records,
       min("offset") AS requested, CAST(0 AS BIGINT) AS lost, 'ok' AS status
FROM log WHERE topic IS NOT NULL
GROUP BY ALL
