SELECT * FROM bronze_company_industries
