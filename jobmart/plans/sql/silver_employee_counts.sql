SELECT * FROM silver_employee_counts
