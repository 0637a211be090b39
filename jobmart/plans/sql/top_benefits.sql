SELECT benefit_type, count(*) AS nb_offres FROM gold_benefits GROUP BY benefit_type
ORDER BY nb_offres DESC, benefit_type ASC LIMIT 10
