SELECT publish, publish_date FROM {{derive_columns}}
