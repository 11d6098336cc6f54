-- Lines and files per outcome.
-- uses: judged_lines
SELECT outcome, count(*) AS lines, count(DISTINCT object_path) AS files,
    min(object_path) AS first_file
FROM judged_lines GROUP BY outcome
