, fields AS (
  SELECT 'job_postings' AS table_name, column_name, value FROM job_postings UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
  UNION ALL SELECT 'benefits' AS table_name, column_name, value FROM benefits UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
  UNION ALL SELECT 'job_skills' AS table_name, column_name, value FROM job_skills UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
  UNION ALL SELECT 'job_industries' AS table_name, column_name, value FROM job_industries UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
  UNION ALL SELECT 'companies' AS table_name, column_name, value FROM companies UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
  UNION ALL SELECT 'employee_counts' AS table_name, column_name, value FROM employee_counts UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
  UNION ALL SELECT 'company_industries' AS table_name, column_name, value FROM company_industries UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
  UNION ALL SELECT 'company_specialities' AS table_name, column_name, value FROM company_specialities UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
  UNION ALL SELECT 'industries' AS table_name, column_name, value FROM industries UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
  UNION ALL SELECT 'skills' AS table_name, column_name, value FROM skills UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
  UNION ALL SELECT 'exchange_rates' AS table_name, column_name, value FROM exchange_rates UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
), cleaned AS (
  SELECT *, CASE WHEN trim(value, ' ') NOT IN ('', 'NULL', 'null', 'N/A') THEN trim(value, ' ') END AS t FROM fields
), counted AS (
  SELECT table_name, column_name, value, count(*) AS n FROM cleaned WHERE t IS NOT NULL GROUP BY ALL
), top AS (
  SELECT * FROM counted QUALIFY row_number() OVER (PARTITION BY table_name, column_name ORDER BY n DESC, value) = 1
)
SELECT table_name, column_name, count(*) AS nb_lignes, count(*) FILTER (t IS NULL) AS nb_missing,
  count(DISTINCT CASE WHEN t IS NOT NULL THEN cleaned.value END) AS nb_distinct,
  count(*) FILTER (regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?')) AS nb_numeric, any_value(top.value) AS top_value, coalesce(any_value(n), 0) AS nb_top
FROM cleaned LEFT JOIN top USING (table_name, column_name) GROUP BY table_name, column_name
