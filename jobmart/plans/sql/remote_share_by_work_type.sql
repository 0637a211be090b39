SELECT type_emploi, nb_offres, nb_remote,
  CAST(((20000 * nb_remote + nb_offres) // (2 * nb_offres)) AS DOUBLE) / 100.0 AS pourcentage_remote
FROM (SELECT formatted_work_type AS type_emploi, count(*) AS nb_offres,
        count(*) FILTER (WHERE remote_allowed) AS nb_remote
      FROM silver_job_postings WHERE coalesce(trim(formatted_work_type) <> '', false)
      GROUP BY formatted_work_type)
ORDER BY nb_offres DESC, type_emploi ASC
