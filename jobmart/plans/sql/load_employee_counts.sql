SELECT * FROM bronze_employee_counts
