SELECT * FROM gold_companies_full
