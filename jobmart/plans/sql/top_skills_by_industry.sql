SELECT industry_id, skill_abr, nb_offres, rang FROM (
  SELECT i.industry_id, s.skill_abr, count(DISTINCT s.job_id) AS nb_offres,
    row_number() OVER (PARTITION BY i.industry_id ORDER BY count(DISTINCT s.job_id) DESC, s.skill_abr ASC) AS rang
  FROM gold_job_skills s JOIN gold_job_industries i ON s.job_id = i.job_id
  GROUP BY i.industry_id, s.skill_abr)
WHERE rang <= 10 ORDER BY industry_id, rang
