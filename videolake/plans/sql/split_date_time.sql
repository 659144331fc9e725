SELECT publish, string_split(cleaned, ' ')[1] AS publish_date, string_split(cleaned, ' ')[2] AS publish_time
FROM {{staged_values}}
