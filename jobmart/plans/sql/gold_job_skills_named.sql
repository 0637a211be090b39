SELECT * FROM gold_job_skills_named
