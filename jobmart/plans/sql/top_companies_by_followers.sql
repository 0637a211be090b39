SELECT company_name, follower_count, employee_count, company_size_label, country
FROM gold_employee_counts ORDER BY follower_count DESC, company_id ASC LIMIT 10
