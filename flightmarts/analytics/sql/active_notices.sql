-- uses: silver_notices
SELECT * EXCLUDE (seq)
FROM silver_notices
WHERE (valid_from IS NULL OR valid_from <= (SELECT max(collected_at) FROM notice_reports))
  AND (valid_to IS NULL OR valid_to >= (SELECT max(collected_at) FROM notice_reports))
