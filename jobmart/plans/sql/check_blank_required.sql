SELECT 'job_postings' AS table_name, 'bronze' AS layer, count(*) FILTER (WHERE NOT coalesce(trim(CAST(job_id AS VARCHAR)) <> '', false) OR NOT coalesce(trim(CAST(title AS VARCHAR)) <> '', false) OR NOT coalesce(trim(CAST(location AS VARCHAR)) <> '', false)) AS nb_lignes FROM bronze_job_postings
UNION ALL
SELECT 'job_postings' AS table_name, 'silver' AS layer, count(*) FILTER (WHERE NOT coalesce(trim(CAST(job_id AS VARCHAR)) <> '', false) OR NOT coalesce(trim(CAST(title AS VARCHAR)) <> '', false) OR NOT coalesce(trim(CAST(location AS VARCHAR)) <> '', false)) AS nb_lignes FROM silver_job_postings
UNION ALL
SELECT 'benefits' AS table_name, 'bronze' AS layer, count(*) FILTER (WHERE NOT coalesce(trim(CAST(job_id AS VARCHAR)) <> '', false) OR NOT coalesce(trim(CAST(type AS VARCHAR)) <> '', false)) AS nb_lignes FROM bronze_benefits
UNION ALL
SELECT 'benefits' AS table_name, 'silver' AS layer, count(*) FILTER (WHERE NOT coalesce(trim(CAST(job_id AS VARCHAR)) <> '', false) OR NOT coalesce(trim(CAST(type AS VARCHAR)) <> '', false)) AS nb_lignes FROM silver_benefits
UNION ALL
SELECT 'job_skills' AS table_name, 'bronze' AS layer, count(*) FILTER (WHERE NOT coalesce(trim(CAST(job_id AS VARCHAR)) <> '', false) OR NOT coalesce(trim(CAST(skill_abr AS VARCHAR)) <> '', false)) AS nb_lignes FROM bronze_job_skills
UNION ALL
SELECT 'job_skills' AS table_name, 'silver' AS layer, count(*) FILTER (WHERE NOT coalesce(trim(CAST(job_id AS VARCHAR)) <> '', false) OR NOT coalesce(trim(CAST(skill_abr AS VARCHAR)) <> '', false)) AS nb_lignes FROM silver_job_skills
UNION ALL
SELECT 'job_industries' AS table_name, 'bronze' AS layer, count(*) FILTER (WHERE NOT coalesce(trim(CAST(job_id AS VARCHAR)) <> '', false) OR NOT coalesce(trim(CAST(industry_id AS VARCHAR)) <> '', false)) AS nb_lignes FROM bronze_job_industries
UNION ALL
SELECT 'job_industries' AS table_name, 'silver' AS layer, count(*) FILTER (WHERE NOT coalesce(trim(CAST(job_id AS VARCHAR)) <> '', false) OR NOT coalesce(trim(CAST(industry_id AS VARCHAR)) <> '', false)) AS nb_lignes FROM silver_job_industries
UNION ALL
SELECT 'companies' AS table_name, 'bronze' AS layer, count(*) FILTER (WHERE NOT coalesce(trim(CAST(company_id AS VARCHAR)) <> '', false) OR NOT coalesce(trim(CAST(name AS VARCHAR)) <> '', false)) AS nb_lignes FROM bronze_companies
UNION ALL
SELECT 'companies' AS table_name, 'silver' AS layer, count(*) FILTER (WHERE NOT coalesce(trim(CAST(company_id AS VARCHAR)) <> '', false) OR NOT coalesce(trim(CAST(name AS VARCHAR)) <> '', false)) AS nb_lignes FROM silver_companies
UNION ALL
SELECT 'employee_counts' AS table_name, 'bronze' AS layer, count(*) FILTER (WHERE NOT coalesce(trim(CAST(company_id AS VARCHAR)) <> '', false)) AS nb_lignes FROM bronze_employee_counts
UNION ALL
SELECT 'employee_counts' AS table_name, 'silver' AS layer, count(*) FILTER (WHERE NOT coalesce(trim(CAST(company_id AS VARCHAR)) <> '', false)) AS nb_lignes FROM silver_employee_counts
UNION ALL
SELECT 'company_industries' AS table_name, 'bronze' AS layer, count(*) FILTER (WHERE NOT coalesce(trim(CAST(company_id AS VARCHAR)) <> '', false) OR NOT coalesce(trim(CAST(industry AS VARCHAR)) <> '', false)) AS nb_lignes FROM bronze_company_industries
UNION ALL
SELECT 'company_industries' AS table_name, 'silver' AS layer, count(*) FILTER (WHERE NOT coalesce(trim(CAST(company_id AS VARCHAR)) <> '', false) OR NOT coalesce(trim(CAST(industry AS VARCHAR)) <> '', false)) AS nb_lignes FROM silver_company_industries
UNION ALL
SELECT 'company_specialities' AS table_name, 'bronze' AS layer, count(*) FILTER (WHERE NOT coalesce(trim(CAST(company_id AS VARCHAR)) <> '', false) OR NOT coalesce(trim(CAST(speciality AS VARCHAR)) <> '', false)) AS nb_lignes FROM bronze_company_specialities
UNION ALL
SELECT 'company_specialities' AS table_name, 'silver' AS layer, count(*) FILTER (WHERE NOT coalesce(trim(CAST(company_id AS VARCHAR)) <> '', false) OR NOT coalesce(trim(CAST(speciality AS VARCHAR)) <> '', false)) AS nb_lignes FROM silver_company_specialities
