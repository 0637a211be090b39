SELECT skill_abr, count(*) AS nb_offres FROM gold_job_skills GROUP BY skill_abr
ORDER BY nb_offres DESC, skill_abr ASC LIMIT 10
