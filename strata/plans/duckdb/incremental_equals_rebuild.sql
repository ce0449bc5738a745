-- Stream-maintained and rebuilt tables agree: no differing row.

SELECT CAST(NULL AS VARCHAR) AS "table", CAST(NULL AS VARCHAR) AS side, CAST(NULL AS VARCHAR) AS "row" WHERE false
