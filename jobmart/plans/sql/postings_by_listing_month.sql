SELECT strftime(DATE '1970-01-01' + CAST(floor(listed_time / 86400000) AS INTEGER), '%Y-%m') AS listing_month,
  count(*) AS nb_offres,
  count(*) FILTER (WHERE remote_allowed) AS nb_remote
FROM silver_job_postings
WHERE listed_time IS NOT NULL
GROUP BY 1 ORDER BY 1
