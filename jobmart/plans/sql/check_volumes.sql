SELECT 'job_postings' AS table_name, 'bronze' AS layer, (SELECT count(*) FROM bronze_job_postings) AS row_count
UNION ALL
SELECT 'job_postings' AS table_name, 'silver' AS layer, (SELECT count(*) FROM silver_job_postings) AS row_count
UNION ALL
SELECT 'job_postings' AS table_name, 'gold' AS layer, (SELECT count(*) FROM gold_job_postings) AS row_count
UNION ALL
SELECT 'benefits' AS table_name, 'bronze' AS layer, (SELECT count(*) FROM bronze_benefits) AS row_count
UNION ALL
SELECT 'benefits' AS table_name, 'silver' AS layer, (SELECT count(*) FROM silver_benefits) AS row_count
UNION ALL
SELECT 'benefits' AS table_name, 'gold' AS layer, (SELECT count(*) FROM gold_benefits) AS row_count
UNION ALL
SELECT 'job_skills' AS table_name, 'bronze' AS layer, (SELECT count(*) FROM bronze_job_skills) AS row_count
UNION ALL
SELECT 'job_skills' AS table_name, 'silver' AS layer, (SELECT count(*) FROM silver_job_skills) AS row_count
UNION ALL
SELECT 'job_skills' AS table_name, 'gold' AS layer, (SELECT count(*) FROM gold_job_skills) AS row_count
UNION ALL
SELECT 'job_industries' AS table_name, 'bronze' AS layer, (SELECT count(*) FROM bronze_job_industries) AS row_count
UNION ALL
SELECT 'job_industries' AS table_name, 'silver' AS layer, (SELECT count(*) FROM silver_job_industries) AS row_count
UNION ALL
SELECT 'job_industries' AS table_name, 'gold' AS layer, (SELECT count(*) FROM gold_job_industries) AS row_count
UNION ALL
SELECT 'companies' AS table_name, 'bronze' AS layer, (SELECT count(*) FROM bronze_companies) AS row_count
UNION ALL
SELECT 'companies' AS table_name, 'silver' AS layer, (SELECT count(*) FROM silver_companies) AS row_count
UNION ALL
SELECT 'companies' AS table_name, 'gold' AS layer, (SELECT count(*) FROM gold_companies) AS row_count
UNION ALL
SELECT 'employee_counts' AS table_name, 'bronze' AS layer, (SELECT count(*) FROM bronze_employee_counts) AS row_count
UNION ALL
SELECT 'employee_counts' AS table_name, 'silver' AS layer, (SELECT count(*) FROM silver_employee_counts) AS row_count
UNION ALL
SELECT 'employee_counts' AS table_name, 'gold' AS layer, (SELECT count(*) FROM gold_employee_counts) AS row_count
UNION ALL
SELECT 'company_industries' AS table_name, 'bronze' AS layer, (SELECT count(*) FROM bronze_company_industries) AS row_count
UNION ALL
SELECT 'company_industries' AS table_name, 'silver' AS layer, (SELECT count(*) FROM silver_company_industries) AS row_count
UNION ALL
SELECT 'company_industries' AS table_name, 'gold' AS layer, (SELECT count(*) FROM gold_company_industries) AS row_count
UNION ALL
SELECT 'company_specialities' AS table_name, 'bronze' AS layer, (SELECT count(*) FROM bronze_company_specialities) AS row_count
UNION ALL
SELECT 'company_specialities' AS table_name, 'silver' AS layer, (SELECT count(*) FROM silver_company_specialities) AS row_count
UNION ALL
SELECT 'company_specialities' AS table_name, 'gold' AS layer, (SELECT count(*) FROM gold_company_specialities) AS row_count
