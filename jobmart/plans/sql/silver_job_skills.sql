SELECT * FROM silver_job_skills
