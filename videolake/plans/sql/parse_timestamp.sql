SELECT publish, published_at FROM {{staged_values}}
