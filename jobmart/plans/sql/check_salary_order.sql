SELECT 'bronze' AS layer, job_id, min_salary, max_salary FROM bronze_job_postings WHERE min_salary > max_salary
UNION ALL
SELECT 'silver' AS layer, job_id, min_salary, max_salary FROM silver_job_postings WHERE min_salary > max_salary
