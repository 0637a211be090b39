SELECT 'job_postings' AS table_name, (SELECT count(*) FROM job_postings) AS rows_parsed, (SELECT count(*) FROM bronze_job_postings) AS rows_loaded, (SELECT count(*) FROM job_postings) - (SELECT count(*) FROM bronze_job_postings) AS rows_rejected
UNION ALL
SELECT 'benefits' AS table_name, (SELECT count(*) FROM benefits) AS rows_parsed, (SELECT count(*) FROM bronze_benefits) AS rows_loaded, (SELECT count(*) FROM benefits) - (SELECT count(*) FROM bronze_benefits) AS rows_rejected
UNION ALL
SELECT 'job_skills' AS table_name, (SELECT count(*) FROM job_skills) AS rows_parsed, (SELECT count(*) FROM bronze_job_skills) AS rows_loaded, (SELECT count(*) FROM job_skills) - (SELECT count(*) FROM bronze_job_skills) AS rows_rejected
UNION ALL
SELECT 'job_industries' AS table_name, (SELECT count(*) FROM job_industries) AS rows_parsed, (SELECT count(*) FROM bronze_job_industries) AS rows_loaded, (SELECT count(*) FROM job_industries) - (SELECT count(*) FROM bronze_job_industries) AS rows_rejected
UNION ALL
SELECT 'companies' AS table_name, (SELECT count(*) FROM companies) AS rows_parsed, (SELECT count(*) FROM bronze_companies) AS rows_loaded, (SELECT count(*) FROM companies) - (SELECT count(*) FROM bronze_companies) AS rows_rejected
UNION ALL
SELECT 'employee_counts' AS table_name, (SELECT count(*) FROM employee_counts) AS rows_parsed, (SELECT count(*) FROM bronze_employee_counts) AS rows_loaded, (SELECT count(*) FROM employee_counts) - (SELECT count(*) FROM bronze_employee_counts) AS rows_rejected
UNION ALL
SELECT 'company_industries' AS table_name, (SELECT count(*) FROM company_industries) AS rows_parsed, (SELECT count(*) FROM bronze_company_industries) AS rows_loaded, (SELECT count(*) FROM company_industries) - (SELECT count(*) FROM bronze_company_industries) AS rows_rejected
UNION ALL
SELECT 'company_specialities' AS table_name, (SELECT count(*) FROM company_specialities) AS rows_parsed, (SELECT count(*) FROM bronze_company_specialities) AS rows_loaded, (SELECT count(*) FROM company_specialities) - (SELECT count(*) FROM bronze_company_specialities) AS rows_rejected
