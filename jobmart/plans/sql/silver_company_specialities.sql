SELECT * FROM silver_company_specialities
