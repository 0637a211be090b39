SELECT * FROM gold_companies
