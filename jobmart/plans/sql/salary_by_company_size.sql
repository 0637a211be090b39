SELECT company_size_label, count(*) AS nb_offres,
  CASE WHEN count(min_salary) > 0 THEN CAST((200 * sum(CAST(round(min_salary * 1000000) AS HUGEINT)) + count(min_salary) * 1000000) // (2 * count(min_salary) * 1000000) AS DOUBLE) / 100.0 END AS avg_min_salary,
  CASE WHEN count(max_salary) > 0 THEN CAST((200 * sum(CAST(round(max_salary * 1000000) AS HUGEINT)) + count(max_salary) * 1000000) // (2 * count(max_salary) * 1000000) AS DOUBLE) / 100.0 END AS avg_max_salary
FROM gold_job_postings WHERE pay_period = 'YEARLY' GROUP BY company_size_label
ORDER BY company_size_label
