SELECT 'job_postings' AS table_name, CAST(job_id AS VARCHAR) AS key_value, count(*) AS nb_lignes FROM silver_job_postings GROUP BY job_id HAVING count(*) > 1
UNION ALL
SELECT 'benefits' AS table_name, CAST(job_id AS VARCHAR) || '|' || CAST(type AS VARCHAR) AS key_value, count(*) AS nb_lignes FROM silver_benefits GROUP BY job_id, type HAVING count(*) > 1
UNION ALL
SELECT 'job_skills' AS table_name, CAST(job_id AS VARCHAR) || '|' || CAST(skill_abr AS VARCHAR) AS key_value, count(*) AS nb_lignes FROM silver_job_skills GROUP BY job_id, skill_abr HAVING count(*) > 1
UNION ALL
SELECT 'job_industries' AS table_name, CAST(job_id AS VARCHAR) || '|' || CAST(industry_id AS VARCHAR) AS key_value, count(*) AS nb_lignes FROM silver_job_industries GROUP BY job_id, industry_id HAVING count(*) > 1
UNION ALL
SELECT 'companies' AS table_name, CAST(company_id AS VARCHAR) AS key_value, count(*) AS nb_lignes FROM silver_companies GROUP BY company_id HAVING count(*) > 1
UNION ALL
SELECT 'company_industries' AS table_name, CAST(company_id AS VARCHAR) || '|' || CAST(industry AS VARCHAR) AS key_value, count(*) AS nb_lignes FROM silver_company_industries GROUP BY company_id, industry HAVING count(*) > 1
UNION ALL
SELECT 'company_specialities' AS table_name, CAST(company_id AS VARCHAR) || '|' || CAST(speciality AS VARCHAR) AS key_value, count(*) AS nb_lignes FROM silver_company_specialities GROUP BY company_id, speciality HAVING count(*) > 1
