SELECT industry_id, nb_offres, CAST(((20000 * nb_offres + sum(nb_offres) OVER ()) // (2 * sum(nb_offres) OVER ())) AS DOUBLE) / 100.0 AS pourcentage
FROM (SELECT industry_id, count(*) AS nb_offres FROM gold_job_industries GROUP BY industry_id)
ORDER BY nb_offres DESC, industry_id ASC
