SELECT id_format, count(*) AS nb_lignes, count(c.company_id) AS nb_matched
FROM (
  SELECT CASE WHEN company_id IS NULL THEN 'missing'
              WHEN regexp_full_match(company_id, '[0-9]+') THEN 'integer'
              WHEN regexp_full_match(company_id, '[0-9]+\.0+') THEN 'float_integer'
              ELSE 'other' END AS id_format,
    CASE WHEN regexp_full_match(trim(company_id), '[+-]?[0-9]+(\.[0-9]+)?')
      THEN CAST(TRY_CAST(trim(company_id) AS DECIMAL(38,0)) AS VARCHAR) END AS rid
  FROM bronze_job_postings) b
LEFT JOIN silver_companies c ON b.rid = c.company_id
GROUP BY id_format ORDER BY id_format
