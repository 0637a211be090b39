SELECT * FROM silver_job_postings_named
