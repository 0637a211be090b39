SELECT * FROM gold_job_industries_named
