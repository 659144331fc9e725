SELECT publish, cleaned FROM {{staged_values}}
