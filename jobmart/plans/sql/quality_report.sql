SELECT 'blank_required' AS check_name, 'job_postings' AS table_name, 'bronze' AS layer, count(*) FILTER (WHERE NOT coalesce(trim(CAST(job_id AS VARCHAR)) <> '', false) OR NOT coalesce(trim(CAST(title AS VARCHAR)) <> '', false) OR NOT coalesce(trim(CAST(location AS VARCHAR)) <> '', false)) AS nb_lignes FROM bronze_job_postings
UNION ALL
SELECT 'salary_order' AS check_name, 'job_postings' AS table_name, 'bronze' AS layer, count(*) FILTER (WHERE coalesce(min_salary > max_salary, false)) AS nb_lignes FROM bronze_job_postings
UNION ALL
SELECT 'date_order' AS check_name, 'job_postings' AS table_name, 'bronze' AS layer, count(*) FILTER (WHERE coalesce(listed_time > expiry, false)) AS nb_lignes FROM bronze_job_postings
UNION ALL
SELECT 'salary_outlier' AS check_name, 'job_postings' AS table_name, 'bronze' AS layer, count(*) FILTER (WHERE coalesce(min_salary > 1000000, false) OR coalesce(med_salary > 1000000, false) OR coalesce(max_salary > 1000000, false)) AS nb_lignes FROM bronze_job_postings
UNION ALL
SELECT 'negative_value' AS check_name, 'job_postings' AS table_name, 'bronze' AS layer, count(*) FILTER (WHERE coalesce(views < 0, false) OR coalesce(applies < 0, false) OR coalesce(min_salary < 0, false) OR coalesce(med_salary < 0, false) OR coalesce(max_salary < 0, false)) AS nb_lignes FROM bronze_job_postings
UNION ALL
SELECT 'blank_required' AS check_name, 'job_postings' AS table_name, 'silver' AS layer, count(*) FILTER (WHERE NOT coalesce(trim(CAST(job_id AS VARCHAR)) <> '', false) OR NOT coalesce(trim(CAST(title AS VARCHAR)) <> '', false) OR NOT coalesce(trim(CAST(location AS VARCHAR)) <> '', false)) AS nb_lignes FROM silver_job_postings
UNION ALL
SELECT 'salary_order' AS check_name, 'job_postings' AS table_name, 'silver' AS layer, count(*) FILTER (WHERE coalesce(min_salary > max_salary, false)) AS nb_lignes FROM silver_job_postings
UNION ALL
SELECT 'date_order' AS check_name, 'job_postings' AS table_name, 'silver' AS layer, count(*) FILTER (WHERE coalesce(listed_time > expiry, false)) AS nb_lignes FROM silver_job_postings
UNION ALL
SELECT 'salary_outlier' AS check_name, 'job_postings' AS table_name, 'silver' AS layer, count(*) FILTER (WHERE coalesce(min_salary > 1000000, false) OR coalesce(med_salary > 1000000, false) OR coalesce(max_salary > 1000000, false)) AS nb_lignes FROM silver_job_postings
UNION ALL
SELECT 'negative_value' AS check_name, 'job_postings' AS table_name, 'silver' AS layer, count(*) FILTER (WHERE coalesce(views < 0, false) OR coalesce(applies < 0, false) OR coalesce(min_salary < 0, false) OR coalesce(med_salary < 0, false) OR coalesce(max_salary < 0, false)) AS nb_lignes FROM silver_job_postings
UNION ALL
SELECT 'blank_required' AS check_name, 'benefits' AS table_name, 'bronze' AS layer, count(*) FILTER (WHERE NOT coalesce(trim(CAST(job_id AS VARCHAR)) <> '', false) OR NOT coalesce(trim(CAST(type AS VARCHAR)) <> '', false)) AS nb_lignes FROM bronze_benefits
UNION ALL
SELECT 'blank_required' AS check_name, 'benefits' AS table_name, 'silver' AS layer, count(*) FILTER (WHERE NOT coalesce(trim(CAST(job_id AS VARCHAR)) <> '', false) OR NOT coalesce(trim(CAST(type AS VARCHAR)) <> '', false)) AS nb_lignes FROM silver_benefits
UNION ALL
SELECT 'blank_required' AS check_name, 'job_skills' AS table_name, 'bronze' AS layer, count(*) FILTER (WHERE NOT coalesce(trim(CAST(job_id AS VARCHAR)) <> '', false) OR NOT coalesce(trim(CAST(skill_abr AS VARCHAR)) <> '', false)) AS nb_lignes FROM bronze_job_skills
UNION ALL
SELECT 'blank_required' AS check_name, 'job_skills' AS table_name, 'silver' AS layer, count(*) FILTER (WHERE NOT coalesce(trim(CAST(job_id AS VARCHAR)) <> '', false) OR NOT coalesce(trim(CAST(skill_abr AS VARCHAR)) <> '', false)) AS nb_lignes FROM silver_job_skills
UNION ALL
SELECT 'blank_required' AS check_name, 'job_industries' AS table_name, 'bronze' AS layer, count(*) FILTER (WHERE NOT coalesce(trim(CAST(job_id AS VARCHAR)) <> '', false) OR NOT coalesce(trim(CAST(industry_id AS VARCHAR)) <> '', false)) AS nb_lignes FROM bronze_job_industries
UNION ALL
SELECT 'blank_required' AS check_name, 'job_industries' AS table_name, 'silver' AS layer, count(*) FILTER (WHERE NOT coalesce(trim(CAST(job_id AS VARCHAR)) <> '', false) OR NOT coalesce(trim(CAST(industry_id AS VARCHAR)) <> '', false)) AS nb_lignes FROM silver_job_industries
UNION ALL
SELECT 'blank_required' AS check_name, 'companies' AS table_name, 'bronze' AS layer, count(*) FILTER (WHERE NOT coalesce(trim(CAST(company_id AS VARCHAR)) <> '', false) OR NOT coalesce(trim(CAST(name AS VARCHAR)) <> '', false)) AS nb_lignes FROM bronze_companies
UNION ALL
SELECT 'size_domain' AS check_name, 'companies' AS table_name, 'bronze' AS layer, count(*) FILTER (WHERE company_size IS NOT NULL AND company_size NOT BETWEEN 0 AND 7 AND company_size <> -1) AS nb_lignes FROM bronze_companies
UNION ALL
SELECT 'blank_required' AS check_name, 'companies' AS table_name, 'silver' AS layer, count(*) FILTER (WHERE NOT coalesce(trim(CAST(company_id AS VARCHAR)) <> '', false) OR NOT coalesce(trim(CAST(name AS VARCHAR)) <> '', false)) AS nb_lignes FROM silver_companies
UNION ALL
SELECT 'size_domain' AS check_name, 'companies' AS table_name, 'silver' AS layer, count(*) FILTER (WHERE company_size IS NOT NULL AND company_size NOT BETWEEN 0 AND 7 AND company_size <> -1) AS nb_lignes FROM silver_companies
UNION ALL
SELECT 'blank_required' AS check_name, 'employee_counts' AS table_name, 'bronze' AS layer, count(*) FILTER (WHERE NOT coalesce(trim(CAST(company_id AS VARCHAR)) <> '', false)) AS nb_lignes FROM bronze_employee_counts
UNION ALL
SELECT 'negative_value' AS check_name, 'employee_counts' AS table_name, 'bronze' AS layer, count(*) FILTER (WHERE coalesce(employee_count < 0, false) OR coalesce(follower_count < 0, false)) AS nb_lignes FROM bronze_employee_counts
UNION ALL
SELECT 'blank_required' AS check_name, 'employee_counts' AS table_name, 'silver' AS layer, count(*) FILTER (WHERE NOT coalesce(trim(CAST(company_id AS VARCHAR)) <> '', false)) AS nb_lignes FROM silver_employee_counts
UNION ALL
SELECT 'negative_value' AS check_name, 'employee_counts' AS table_name, 'silver' AS layer, count(*) FILTER (WHERE coalesce(employee_count < 0, false) OR coalesce(follower_count < 0, false)) AS nb_lignes FROM silver_employee_counts
UNION ALL
SELECT 'blank_required' AS check_name, 'company_industries' AS table_name, 'bronze' AS layer, count(*) FILTER (WHERE NOT coalesce(trim(CAST(company_id AS VARCHAR)) <> '', false) OR NOT coalesce(trim(CAST(industry AS VARCHAR)) <> '', false)) AS nb_lignes FROM bronze_company_industries
UNION ALL
SELECT 'blank_required' AS check_name, 'company_industries' AS table_name, 'silver' AS layer, count(*) FILTER (WHERE NOT coalesce(trim(CAST(company_id AS VARCHAR)) <> '', false) OR NOT coalesce(trim(CAST(industry AS VARCHAR)) <> '', false)) AS nb_lignes FROM silver_company_industries
UNION ALL
SELECT 'blank_required' AS check_name, 'company_specialities' AS table_name, 'bronze' AS layer, count(*) FILTER (WHERE NOT coalesce(trim(CAST(company_id AS VARCHAR)) <> '', false) OR NOT coalesce(trim(CAST(speciality AS VARCHAR)) <> '', false)) AS nb_lignes FROM bronze_company_specialities
UNION ALL
SELECT 'blank_required' AS check_name, 'company_specialities' AS table_name, 'silver' AS layer, count(*) FILTER (WHERE NOT coalesce(trim(CAST(company_id AS VARCHAR)) <> '', false) OR NOT coalesce(trim(CAST(speciality AS VARCHAR)) <> '', false)) AS nb_lignes FROM silver_company_specialities
