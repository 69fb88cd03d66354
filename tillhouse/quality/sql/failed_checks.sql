SELECT table_name, dq_check_name, datetime, dq_check_result FROM dq_checks_results WHERE dq_check_result = 1
