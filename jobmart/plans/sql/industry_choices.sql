SELECT DISTINCT industry_id FROM (
  SELECT industry_id, title, row_number() OVER (PARTITION BY industry_id ORDER BY count(*) DESC, title ASC) AS rang
  FROM gold_job_industries GROUP BY industry_id, title)
WHERE rang <= 10 ORDER BY industry_id
