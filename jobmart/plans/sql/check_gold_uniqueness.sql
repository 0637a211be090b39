SELECT 'job_postings' AS table_name, (SELECT count(*) FROM gold_job_postings) AS total_lignes, (SELECT count(*) FROM (SELECT DISTINCT job_id FROM gold_job_postings WHERE job_id IS NOT NULL)) AS total_distincts
UNION ALL
SELECT 'benefits' AS table_name, (SELECT count(*) FROM gold_benefits) AS total_lignes, (SELECT count(*) FROM (SELECT DISTINCT job_id, benefit_type FROM gold_benefits WHERE job_id IS NOT NULL AND benefit_type IS NOT NULL)) AS total_distincts
UNION ALL
SELECT 'job_skills' AS table_name, (SELECT count(*) FROM gold_job_skills) AS total_lignes, (SELECT count(*) FROM (SELECT DISTINCT job_id, skill_abr FROM gold_job_skills WHERE job_id IS NOT NULL AND skill_abr IS NOT NULL)) AS total_distincts
UNION ALL
SELECT 'job_industries' AS table_name, (SELECT count(*) FROM gold_job_industries) AS total_lignes, (SELECT count(*) FROM (SELECT DISTINCT job_id, industry_id FROM gold_job_industries WHERE job_id IS NOT NULL AND industry_id IS NOT NULL)) AS total_distincts
UNION ALL
SELECT 'companies' AS table_name, (SELECT count(*) FROM gold_companies) AS total_lignes, (SELECT count(*) FROM (SELECT DISTINCT company_id FROM gold_companies WHERE company_id IS NOT NULL)) AS total_distincts
UNION ALL
SELECT 'company_industries' AS table_name, (SELECT count(*) FROM gold_company_industries) AS total_lignes, (SELECT count(*) FROM (SELECT DISTINCT company_id, industry FROM gold_company_industries WHERE company_id IS NOT NULL AND industry IS NOT NULL)) AS total_distincts
UNION ALL
SELECT 'company_specialities' AS table_name, (SELECT count(*) FROM gold_company_specialities) AS total_lignes, (SELECT count(*) FROM (SELECT DISTINCT company_id, speciality FROM gold_company_specialities WHERE company_id IS NOT NULL AND speciality IS NOT NULL)) AS total_distincts
