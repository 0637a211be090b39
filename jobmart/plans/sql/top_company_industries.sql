SELECT industry, count(DISTINCT company_id) AS nb_entreprises
FROM gold_company_industries GROUP BY industry
ORDER BY nb_entreprises DESC, industry ASC LIMIT 10
