SELECT * FROM bronze_companies
