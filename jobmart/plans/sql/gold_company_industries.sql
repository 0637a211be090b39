SELECT * FROM gold_company_industries
