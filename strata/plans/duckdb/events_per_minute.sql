-- Events and deletes per table and change-time minute on the bus.

SELECT "table", make_timestamp((ts_ms - ts_ms % 60000) * 1000) AS window_start, count(*) AS events,
       count(*) FILTER (WHERE op = 'd') AS deletes
FROM log WHERE topic IS NOT NULL AND "table" IS NOT NULL AND ts_ms IS NOT NULL
GROUP BY ALL
