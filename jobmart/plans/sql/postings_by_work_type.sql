SELECT type_emploi, nb_offres, CAST(((20000 * nb_offres + sum(nb_offres) OVER ()) // (2 * sum(nb_offres) OVER ())) AS DOUBLE) / 100.0 AS pourcentage
FROM (SELECT formatted_work_type AS type_emploi, count(*) AS nb_offres FROM gold_job_postings
      WHERE coalesce(trim(formatted_work_type) <> '', false) GROUP BY formatted_work_type)
ORDER BY nb_offres DESC, type_emploi ASC
