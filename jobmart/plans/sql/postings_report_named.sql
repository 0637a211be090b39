, titles AS (
  SELECT industry_id, title, count(*) AS n FROM gold_job_industries_named GROUP BY ALL
), sums AS (
  SELECT i.industry_id, p.title, sum(CAST(round(p.max_salary * 1000000) AS HUGEINT)) AS s, count(*) AS n
  FROM gold_job_industries_named i JOIN gold_job_postings_named p USING (job_id)
  WHERE p.max_salary IS NOT NULL AND p.pay_period = 'YEARLY' GROUP BY ALL
), types AS (
  SELECT formatted_work_type AS label, count(*) AS n FROM gold_job_postings_named GROUP BY ALL
), skills_wanted AS (
  SELECT skill_abr AS label, count(*) AS n FROM gold_job_skills_named GROUP BY ALL
), benefits_offered AS (
  SELECT benefit_type AS label, count(*) AS n FROM gold_benefits_named GROUP BY ALL
), report AS (
  SELECT 'top_titles_by_industry' AS analysis, industry_id, title AS label, n AS nb_offres, NULL::DOUBLE AS valeur,
    row_number() OVER (PARTITION BY industry_id ORDER BY n DESC, title) AS rang FROM titles
  UNION ALL SELECT 'top_salaries_by_industry', industry_id, title, NULL, ((200 * s + n * 1000000) // (2 * n * 1000000))::DOUBLE / 100.0,
    row_number() OVER (PARTITION BY industry_id ORDER BY s::DOUBLE / (n * 1000000.0) DESC, title) FROM sums
  UNION ALL SELECT 'postings_by_work_type_all', NULL, label, n, ((20000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ()))::DOUBLE / 100.0,
    row_number() OVER (ORDER BY n DESC, label) FROM types
  UNION ALL SELECT 'top_skills', NULL, label, n, NULL, row_number() OVER (ORDER BY n DESC, label) FROM skills_wanted
  UNION ALL SELECT 'top_benefits', NULL, label, n, NULL, row_number() OVER (ORDER BY n DESC, label) FROM benefits_offered
)
SELECT * FROM report WHERE rang <= 10 OR analysis = 'postings_by_work_type_all'
