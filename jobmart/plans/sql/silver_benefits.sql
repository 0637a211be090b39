SELECT * FROM silver_benefits
