SELECT * FROM gold_employee_counts
