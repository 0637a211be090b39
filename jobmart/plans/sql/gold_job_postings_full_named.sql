SELECT * FROM gold_job_postings_full_named
