SELECT job_id, min_salary, med_salary, max_salary FROM silver_job_postings WHERE min_salary > 1000000 OR med_salary > 1000000 OR max_salary > 1000000
