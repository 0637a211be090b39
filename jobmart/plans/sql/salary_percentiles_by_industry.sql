SELECT industry_id, count(*) AS nb_offres,
  min(CASE WHEN rn >= (n + 3) // 4 THEN max_salary END) AS p25,
  min(CASE WHEN rn >= (n + 1) // 2 THEN max_salary END) AS p50,
  min(CASE WHEN rn >= (3 * n + 3) // 4 THEN max_salary END) AS p75
FROM (
  SELECT i.industry_id, p.max_salary,
    row_number() OVER (PARTITION BY i.industry_id ORDER BY p.max_salary) AS rn,
    count(*) OVER (PARTITION BY i.industry_id) AS n
  FROM gold_job_industries i JOIN gold_job_postings p ON i.job_id = p.job_id
  WHERE p.max_salary IS NOT NULL AND p.pay_period = 'YEARLY')
GROUP BY industry_id ORDER BY industry_id
