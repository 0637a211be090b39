SELECT CASE company_size WHEN 0 THEN '1 (Très petite)' WHEN 1 THEN '2-10' WHEN 2 THEN '11-50'
      WHEN 3 THEN '51-200' WHEN 4 THEN '201-500' WHEN 5 THEN '501-1000' WHEN 6 THEN '1001-5000'
      WHEN 7 THEN '5000+' ELSE 'Non spécifié' END AS company_size_label, nb_offres,
  CAST(((20000 * nb_offres + sum(nb_offres) OVER ()) // (2 * sum(nb_offres) OVER ())) AS DOUBLE) / 100.0 AS pourcentage
FROM (
  SELECT c.company_size, count(DISTINCT p.job_id) AS nb_offres
  FROM gold_job_postings p JOIN gold_companies c ON p.company_id = c.company_id
  GROUP BY c.company_size)
ORDER BY company_size
