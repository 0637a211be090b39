SELECT * FROM gold_company_specialities
