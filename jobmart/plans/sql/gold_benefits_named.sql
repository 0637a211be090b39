SELECT * FROM gold_benefits_named
