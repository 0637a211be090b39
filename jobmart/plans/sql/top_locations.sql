SELECT location, count(*) AS nb_offres FROM silver_job_postings GROUP BY location
ORDER BY nb_offres DESC, location ASC LIMIT 20
