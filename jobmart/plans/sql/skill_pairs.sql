SELECT a.skill_abr AS skill_a, b.skill_abr AS skill_b, count(DISTINCT a.job_id) AS nb_offres
FROM gold_job_skills a JOIN gold_job_skills b ON a.job_id = b.job_id AND a.skill_abr < b.skill_abr
GROUP BY a.skill_abr, b.skill_abr
ORDER BY nb_offres DESC, skill_a ASC, skill_b ASC LIMIT 20
