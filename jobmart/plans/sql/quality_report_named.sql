, checked AS (
  SELECT 'duplicate_key' AS check_name, 'job_postings' AS table_name, 'silver' AS layer, count(*) - count(DISTINCT job_id) AS nb_lignes FROM silver_job_postings_named
  UNION ALL SELECT 'duplicate_key', 'job_postings', 'gold', count(*) - count(DISTINCT job_id) FROM gold_job_postings_named
  UNION ALL SELECT 'duplicate_key', 'benefits', 'silver', count(*) - count(DISTINCT (job_id, type)) FROM silver_benefits
  UNION ALL SELECT 'duplicate_key', 'benefits', 'gold', count(*) - count(DISTINCT (job_id, benefit_type)) FROM gold_benefits_named
  UNION ALL SELECT 'duplicate_key', 'job_skills', 'silver', count(*) - count(DISTINCT (job_id, skill_abr)) FROM silver_job_skills
  UNION ALL SELECT 'duplicate_key', 'job_skills', 'gold', count(*) - count(DISTINCT (job_id, skill_abr)) FROM gold_job_skills_named
  UNION ALL SELECT 'duplicate_key', 'job_industries', 'silver', count(*) - count(DISTINCT (job_id, industry_id)) FROM silver_job_industries
  UNION ALL SELECT 'duplicate_key', 'job_industries', 'gold', count(*) - count(DISTINCT (job_id, industry_id)) FROM gold_job_industries_named
  UNION ALL SELECT 'blank_required', 'job_postings', 'silver', count(*) FILTER (coalesce(trim(job_id), '') = '' OR coalesce(trim(title), '') = '' OR coalesce(trim(location), '') = '') FROM silver_job_postings_named
  UNION ALL SELECT 'blank_required', 'benefits', 'silver', count(*) FILTER (coalesce(trim(job_id), '') = '' OR coalesce(trim(type), '') = '') FROM silver_benefits
  UNION ALL SELECT 'blank_required', 'job_skills', 'silver', count(*) FILTER (coalesce(trim(job_id), '') = '' OR coalesce(trim(skill_abr), '') = '') FROM silver_job_skills
  UNION ALL SELECT 'blank_required', 'job_industries', 'silver', count(*) FILTER (coalesce(trim(job_id), '') = '' OR coalesce(trim(industry_id), '') = '') FROM silver_job_industries
  UNION ALL SELECT 'salary_order', 'job_postings', 'silver', count(*) FILTER (min_salary > max_salary) FROM silver_job_postings_named
  UNION ALL SELECT 'date_order', 'job_postings', 'silver', count(*) FILTER (listed_time > expiry) FROM silver_job_postings_named
  UNION ALL SELECT 'negative_value', 'job_postings', 'silver', count(*) FILTER (views < 0 OR applies < 0 OR min_salary < 0 OR med_salary < 0 OR max_salary < 0) FROM silver_job_postings_named
  UNION ALL SELECT 'salary_outlier', 'job_postings', 'silver', count(*) FILTER (min_salary > 1000000 OR med_salary > 1000000 OR max_salary > 1000000) FROM silver_job_postings_named
)
SELECT * FROM checked
