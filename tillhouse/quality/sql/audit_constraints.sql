WITH flagged AS (
    SELECT *,
        (dq_check_result NOT BETWEEN 0 AND 1) IS TRUE AS bad_result,
        (length(rtrim(table_name, ' ')) > 255 OR length(rtrim(dq_check_name, ' ')) > 255) IS TRUE AS bad_length
    FROM dq_checks_results
)
SELECT * FROM flagged WHERE bad_result OR bad_length
