SELECT * FROM silver_companies
