SELECT speciality, count(DISTINCT company_id) AS nb_entreprises
FROM gold_company_specialities GROUP BY speciality
ORDER BY nb_entreprises DESC, speciality ASC LIMIT 10
