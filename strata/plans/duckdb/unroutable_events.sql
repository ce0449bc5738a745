-- Log entries no table takes, by reason and table text.

SELECT CASE WHEN "table" IS NULL THEN 'malformed' ELSE 'unknown_table' END AS reason, "table", count(*) AS events
FROM log
WHERE "table" IS NULL OR "table" NOT IN (SELECT table_name FROM table_registry)
GROUP BY ALL
