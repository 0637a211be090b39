SELECT * FROM silver_company_industries
