SELECT * FROM silver_job_industries
