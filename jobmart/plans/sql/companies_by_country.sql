SELECT country, count(DISTINCT company_id) AS nb_entreprises
FROM gold_companies WHERE coalesce(trim(country) <> '', false) GROUP BY country
ORDER BY nb_entreprises DESC, country ASC LIMIT 20
