SELECT industry_id, title, nb_offres, rang FROM (
  SELECT industry_id, title, count(*) AS nb_offres,
    row_number() OVER (PARTITION BY industry_id ORDER BY count(*) DESC, title ASC) AS rang
  FROM gold_job_industries GROUP BY industry_id, title)
WHERE rang <= 10 AND industry_id = '4' ORDER BY rang
