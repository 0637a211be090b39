SELECT * FROM bronze_company_specialities
