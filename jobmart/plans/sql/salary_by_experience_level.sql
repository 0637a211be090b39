SELECT formatted_experience_level, count(*) AS nb_offres,
  min(CASE WHEN rn >= (n + 3) // 4 THEN max_salary END) AS p25,
  min(CASE WHEN rn >= (n + 1) // 2 THEN max_salary END) AS p50,
  min(CASE WHEN rn >= (3 * n + 3) // 4 THEN max_salary END) AS p75
FROM (
  SELECT formatted_experience_level, max_salary,
    row_number() OVER (PARTITION BY formatted_experience_level ORDER BY max_salary) AS rn,
    count(*) OVER (PARTITION BY formatted_experience_level) AS n
  FROM silver_job_postings
  WHERE max_salary IS NOT NULL AND pay_period = 'YEARLY'
    AND coalesce(trim(formatted_experience_level) != '', false))
GROUP BY formatted_experience_level ORDER BY formatted_experience_level
