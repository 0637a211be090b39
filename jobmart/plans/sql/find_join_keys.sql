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
), texts AS (
  SELECT DISTINCT table_name, column_name, t,
    CASE WHEN regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(t AS DECIMAL(38,10)) END AS number
  FROM cleaned WHERE t IS NOT NULL
), sizes AS (
  SELECT table_name, column_name, count(*) AS nb_values FROM texts GROUP BY ALL
), found AS (
  SELECT a.table_name, a.column_name, b.table_name AS other_table, b.column_name AS other_column, a.t, true AS same
  FROM texts a JOIN texts b ON a.t = b.t AND a.table_name <> b.table_name
  UNION ALL
  SELECT DISTINCT a.table_name, a.column_name, b.table_name, b.column_name, a.t, false
  FROM texts a JOIN (SELECT DISTINCT table_name, column_name, number FROM texts) b ON a.number = b.number AND a.table_name <> b.table_name
)
SELECT table_name, column_name, other_table, other_column, any_value(nb_values) AS nb_values,
  count(DISTINCT CASE WHEN same THEN t END) AS nb_found, count(DISTINCT t) AS nb_found_repaired
FROM found JOIN sizes USING (table_name, column_name) GROUP BY ALL
