SELECT industry_id, company_size_order, company_size_label, nb_offres,
  CAST(((20000 * nb_offres + sum(nb_offres) OVER (PARTITION BY industry_id))
        // (2 * sum(nb_offres) OVER (PARTITION BY industry_id))) AS DOUBLE) / 100.0 AS pourcentage
FROM (
  SELECT i.industry_id,
    CASE WHEN p.company_size BETWEEN 0 AND 7 THEN p.company_size END AS company_size_order,
    p.company_size_label, count(*) AS nb_offres
  FROM gold_job_industries i JOIN gold_job_postings p ON i.job_id = p.job_id
  GROUP BY 1, 2, 3)
ORDER BY industry_id, company_size_order NULLS LAST
