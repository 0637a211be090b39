SELECT formatted_experience_level, nb_offres,
  CAST(((20000 * nb_offres + sum(nb_offres) OVER ()) // (2 * sum(nb_offres) OVER ())) AS DOUBLE) / 100.0 AS pourcentage
FROM (SELECT formatted_experience_level, count(*) AS nb_offres FROM silver_job_postings
      WHERE coalesce(trim(formatted_experience_level) <> '', false) GROUP BY formatted_experience_level)
ORDER BY nb_offres DESC, formatted_experience_level ASC
