SELECT CASE c.company_size WHEN 0 THEN '1 (Très petite)' WHEN 1 THEN '2-10' WHEN 2 THEN '11-50'
      WHEN 3 THEN '51-200' WHEN 4 THEN '201-500' WHEN 5 THEN '501-1000' WHEN 6 THEN '1001-5000'
      WHEN 7 THEN '5000+' ELSE 'Non spécifié' END AS company_size_label,
  CAST((2 * sum(e.employee_count) + count(*)) // (2 * count(*)) AS DOUBLE) AS avg_employees,
  count(*) AS nb_entreprises
FROM gold_employee_counts e JOIN gold_companies c ON e.company_id = c.company_id
GROUP BY c.company_size ORDER BY c.company_size
