SELECT industry_id, skill_a, skill_b, nb_offres, rang FROM (
  SELECT industry_id, skill_a, skill_b, nb_offres,
    row_number() OVER (PARTITION BY industry_id ORDER BY nb_offres DESC, skill_a, skill_b) AS rang
  FROM (
    SELECT i.industry_id, a.skill_abr AS skill_a, b.skill_abr AS skill_b, count(*) AS nb_offres
    FROM gold_job_skills a
    JOIN gold_job_skills b ON a.job_id = b.job_id AND a.skill_abr < b.skill_abr
    JOIN gold_job_industries i ON i.job_id = a.job_id
    GROUP BY 1, 2, 3))
WHERE rang <= 10 ORDER BY industry_id, rang
