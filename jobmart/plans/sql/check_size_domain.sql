SELECT 'bronze' AS layer, company_id, company_size FROM bronze_companies WHERE company_size IS NOT NULL AND company_size NOT BETWEEN 0 AND 7 AND company_size <> -1
UNION ALL
SELECT 'silver' AS layer, company_id, company_size FROM silver_companies WHERE company_size IS NOT NULL AND company_size NOT BETWEEN 0 AND 7 AND company_size <> -1
