-- Orders and revenue of each order date at the end of each day, where they differ from the day before.
,
dated AS (
  SELECT *, DATE '1970-01-01' + CAST(floor(ts_ms / 86400000) AS INTEGER) AS day FROM ord_v WHERE id IS NOT NULL AND ts_ms IS NOT NULL
),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM dated),
versions AS (
  SELECT *, lead(day) OVER (PARTITION BY id ORDER BY day) AS until FROM (
    SELECT * FROM dated QUALIFY row_number() OVER (PARTITION BY id, day ORDER BY ts_ms DESC, lsn DESC NULLS LAST) = 1)
),
at_end AS (
  SELECT TRY_CAST(substr(v.created_at, 1, 10) AS DATE) AS order_date, d.day, count(*) AS orders,
         sum(CAST(round(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38, 10)), 2) * 100 AS BIGINT)) AS c
  FROM versions v JOIN days d ON v.day <= d.day AND (v.until IS NULL OR d.day < v.until)
  WHERE op IS DISTINCT FROM 'd' AND status IS DISTINCT FROM 'cancelled'
  GROUP BY ALL
),
every AS (
  SELECT o.order_date, d.day, coalesce(a.orders, 0) AS orders, coalesce(a.c, 0) AS c
  FROM (SELECT DISTINCT order_date FROM at_end) o CROSS JOIN days d
  LEFT JOIN at_end a ON a.order_date IS NOT DISTINCT FROM o.order_date AND a.day = d.day
)
SELECT order_date, day, orders, CAST(c AS DECIMAL(38, 0)) / 100 AS revenue FROM every
WINDOW w AS (PARTITION BY order_date ORDER BY day)
QUALIFY orders <> lag(orders, 1, 0) OVER w OR c <> lag(c, 1, 0) OVER w
