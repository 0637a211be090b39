SELECT 'bronze' AS layer, 'job_postings' AS table_name, 'views' AS column_name, count(*) FILTER (WHERE views < 0) AS nb_lignes FROM bronze_job_postings
UNION ALL
SELECT 'bronze' AS layer, 'job_postings' AS table_name, 'applies' AS column_name, count(*) FILTER (WHERE applies < 0) AS nb_lignes FROM bronze_job_postings
UNION ALL
SELECT 'bronze' AS layer, 'job_postings' AS table_name, 'min_salary' AS column_name, count(*) FILTER (WHERE min_salary < 0) AS nb_lignes FROM bronze_job_postings
UNION ALL
SELECT 'bronze' AS layer, 'job_postings' AS table_name, 'med_salary' AS column_name, count(*) FILTER (WHERE med_salary < 0) AS nb_lignes FROM bronze_job_postings
UNION ALL
SELECT 'bronze' AS layer, 'job_postings' AS table_name, 'max_salary' AS column_name, count(*) FILTER (WHERE max_salary < 0) AS nb_lignes FROM bronze_job_postings
UNION ALL
SELECT 'bronze' AS layer, 'employee_counts' AS table_name, 'employee_count' AS column_name, count(*) FILTER (WHERE employee_count < 0) AS nb_lignes FROM bronze_employee_counts
UNION ALL
SELECT 'bronze' AS layer, 'employee_counts' AS table_name, 'follower_count' AS column_name, count(*) FILTER (WHERE follower_count < 0) AS nb_lignes FROM bronze_employee_counts
UNION ALL
SELECT 'silver' AS layer, 'job_postings' AS table_name, 'views' AS column_name, count(*) FILTER (WHERE views < 0) AS nb_lignes FROM silver_job_postings
UNION ALL
SELECT 'silver' AS layer, 'job_postings' AS table_name, 'applies' AS column_name, count(*) FILTER (WHERE applies < 0) AS nb_lignes FROM silver_job_postings
UNION ALL
SELECT 'silver' AS layer, 'job_postings' AS table_name, 'min_salary' AS column_name, count(*) FILTER (WHERE min_salary < 0) AS nb_lignes FROM silver_job_postings
UNION ALL
SELECT 'silver' AS layer, 'job_postings' AS table_name, 'med_salary' AS column_name, count(*) FILTER (WHERE med_salary < 0) AS nb_lignes FROM silver_job_postings
UNION ALL
SELECT 'silver' AS layer, 'job_postings' AS table_name, 'max_salary' AS column_name, count(*) FILTER (WHERE max_salary < 0) AS nb_lignes FROM silver_job_postings
UNION ALL
SELECT 'silver' AS layer, 'employee_counts' AS table_name, 'employee_count' AS column_name, count(*) FILTER (WHERE employee_count < 0) AS nb_lignes FROM silver_employee_counts
UNION ALL
SELECT 'silver' AS layer, 'employee_counts' AS table_name, 'follower_count' AS column_name, count(*) FILTER (WHERE follower_count < 0) AS nb_lignes FROM silver_employee_counts
