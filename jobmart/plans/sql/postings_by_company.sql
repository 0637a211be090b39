SELECT company_id, max(company_name) AS company_name, max(company_size_label) AS company_size_label,
  count(DISTINCT job_id) AS nb_offres
FROM gold_job_postings WHERE company_id IS NOT NULL GROUP BY company_id
ORDER BY nb_offres DESC, company_id ASC LIMIT 20
