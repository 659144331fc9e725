SELECT publish, publish_hour FROM {{derive_columns}}
