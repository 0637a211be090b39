SELECT 'bronze' AS layer, count(*) AS total_rows,
  count(*) FILTER (WHERE company_id IN (SELECT company_id FROM bronze_companies)) AS matched_rows
FROM bronze_job_postings
UNION ALL
SELECT 'silver' AS layer, count(*) AS total_rows,
  count(*) FILTER (WHERE company_id IN (SELECT company_id FROM silver_companies)) AS matched_rows
FROM silver_job_postings
