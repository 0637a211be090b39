SELECT * FROM gold_benefits
