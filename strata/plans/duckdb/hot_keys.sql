-- The twenty keys with most change events per table.
,
ids AS (
  SELECT "table",
    CASE WHEN "table" IN ('customers', 'products')
           THEN CASE WHEN json_type(img, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(TRY_CAST(json_extract_string(img, '$.id') AS INTEGER) AS BIGINT) END
         ELSE CASE WHEN json_type(img, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(img, '$.id') AS BIGINT) END
    END AS id
  FROM images WHERE "table" IN (SELECT table_name FROM table_registry)
),
counts AS (SELECT "table", id, count(*) AS events FROM ids WHERE id IS NOT NULL GROUP BY ALL)
SELECT "table", CAST(rank AS INTEGER) AS rank, id, events FROM (
  SELECT *, row_number() OVER (PARTITION BY "table" ORDER BY events DESC, id ASC) AS rank FROM counts
) WHERE rank <= 20
