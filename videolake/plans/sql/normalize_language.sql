SELECT language, lang FROM {{staged_values}}
