SELECT * FROM bronze_job_industries
