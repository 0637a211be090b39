, listed AS (
  SELECT job_id, listed_time AS opens, least(
    CASE WHEN expiry >= listed_time AND expiry <= 253402300799999 THEN expiry END,
    CASE WHEN closed_time >= listed_time AND closed_time <= 253402300799999 THEN closed_time END) AS ends
  FROM silver_job_postings WHERE listed_time BETWEEN -62135596800000 AND 253402300799999
), periods AS (
  SELECT industry_id, epoch_ms(opens)::DATE AS opens, epoch_ms(coalesce(ends, opens))::DATE AS ends
  FROM listed LEFT JOIN silver_job_industries USING (job_id)
), days AS (
  SELECT industry_id, opens AS day FROM periods UNION SELECT industry_id, ends FROM periods
)
SELECT d.industry_id, d.day, count(*) FILTER (p.opens = d.day) AS opened, count(*) FILTER (p.ends = d.day) AS ended,
  count(*) FILTER (p.opens <= d.day AND p.ends > d.day) AS still_open
FROM days d JOIN periods p ON p.industry_id IS NOT DISTINCT FROM d.industry_id
GROUP BY d.industry_id, d.day
