SELECT * FROM bronze_benefits
