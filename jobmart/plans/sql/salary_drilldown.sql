SELECT industry_id, title, avg_max_salary, rang FROM (
  SELECT industry_id, title,
    CAST((200 * s + n * 1000000) // (2 * n * 1000000) AS DOUBLE) / 100.0 AS avg_max_salary,
    row_number() OVER (PARTITION BY industry_id ORDER BY CAST(s AS DOUBLE) / (n * 1000000.0) DESC, title ASC) AS rang
  FROM (
    SELECT i.industry_id, p.title, sum(CAST(round(p.max_salary * 1000000) AS HUGEINT)) AS s, count(*) AS n
    FROM gold_job_industries i JOIN gold_job_postings p ON i.job_id = p.job_id
    WHERE p.max_salary IS NOT NULL AND p.pay_period = 'YEARLY'
    GROUP BY i.industry_id, p.title))
WHERE rang <= 10 AND industry_id = '4' ORDER BY rang
