SELECT file_path, delivery_id,
    count(*) FILTER (line_text <> '') AS line_count,
    sum(length(line_text))::BIGINT AS char_count
FROM landing_lines
GROUP BY file_path, delivery_id
QUALIFY delivery_id = min(delivery_id) OVER (PARTITION BY file_path)
