, snapshots AS (
  SELECT trim(company_id) AS company_id, time_recorded AS t, employee_count AS n, follower_count AS f,
    row_number() OVER (PARTITION BY trim(company_id) ORDER BY time_recorded, employee_count, follower_count) AS up,
    row_number() OVER (PARTITION BY trim(company_id) ORDER BY time_recorded DESC, employee_count, follower_count) AS down
  FROM bronze_employee_counts
  WHERE trim(company_id) <> '' AND employee_count >= 0 AND follower_count >= 0 AND time_recorded IS NOT NULL
)
SELECT a.company_id, c.name AS company_name, a.t AS first_time, b.t AS last_time, a.n AS employees_first, b.n AS employees_last,
  a.f AS followers_first, b.f AS followers_last,
  CASE WHEN a.n > 0 THEN sign(b.n - a.n) * ((20000 * abs(b.n - a.n) + a.n) // (2 * a.n)) / 100.0 END AS employee_growth
FROM snapshots a JOIN snapshots b ON a.company_id = b.company_id AND a.up = 1 AND b.down = 1 AND a.t < b.t
  JOIN gold_companies c ON a.company_id = c.company_id
